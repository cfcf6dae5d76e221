-- uses: current_policies, current_claims, silver_policy_merge, silver_claims_merge
WITH policies AS (SELECT * EXCLUDE (silver_load_date) FROM silver_policy_merge),
claims AS (SELECT * EXCLUDE (silver_load_date) FROM silver_claims_merge),
unlike(table_name, record_id, bronze_modified, silver_modified) AS (
    SELECT 'policy', policy_id, b.modified_date, policies.modified_date
    FROM (SELECT COLUMNS(lambda name: name <> 'landed_at') FROM current_policies EXCEPT FROM policies) b
    LEFT JOIN policies USING (policy_id)
    UNION ALL
    SELECT 'claims', claim_id, b.modified_date, claims.modified_date
    FROM (SELECT COLUMNS(lambda name: name <> 'landed_at') FROM current_claims EXCEPT FROM claims) b
    LEFT JOIN claims USING (claim_id)
)
SELECT table_name, record_id,
       CASE WHEN silver_modified IS NULL THEN 'missing' WHEN bronze_modified > silver_modified THEN 'stale'
            ELSE 'differs' END AS verdict,
       bronze_modified, silver_modified
FROM unlike
