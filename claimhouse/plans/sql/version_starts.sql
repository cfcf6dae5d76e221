-- The table and start of every version that the three loads open.
-- uses: dim_policy_scd2, claim_versions_by_run
SELECT 'policy' AS entity, scd_start_date FROM dim_policy_scd2
UNION ALL SELECT 'claims', scd_start_date FROM claim_versions_by_run
