-- uses: fact_claims_scd2, silver_policy_merge
SELECT *
FROM (
    SELECT claim_id, f.policy_id, unnest(['customer_id', 'agent_id', 'coverage_id']) AS key_name,
           unnest([f.customer_id, f.agent_id, f.coverage_id]) AS on_claim,
           unnest([p.customer_id, p.agent_id, p.coverage_id]) AS on_policy
    FROM fact_claims_scd2 f LEFT JOIN silver_policy_merge p ON f.policy_id = p.policy_id
    WHERE is_current = 1
)
WHERE on_claim IS DISTINCT FROM on_policy
