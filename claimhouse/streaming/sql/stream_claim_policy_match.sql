-- uses: first_landed_claims
WITH first_policies AS (
    SELECT DISTINCT ON (policy_id) * FROM bronze_policy WHERE trim(policy_id, ' ') <> '' ORDER BY landed_at
)
SELECT claim_id, policy_id, c.landed_at AS claim_landed_at, customer_id, agent_id, coverage_id,
       p.landed_at AS policy_landed_at,
       CASE WHEN p.landed_at <= c.landed_at THEN 'on_time' WHEN p.landed_at > c.landed_at THEN 'late' ELSE 'orphan' END
           AS match_status
FROM first_landed_claims c LEFT JOIN first_policies p USING (policy_id)
