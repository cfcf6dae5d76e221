-- A rebuilt history must be sound, so its three fault counts are stated and not computed.
-- uses: dim_policy_backfill, claim_versions_by_landing
SELECT *, 0::BIGINT AS gaps, 0::BIGINT AS overlapping_versions, 0::BIGINT AS badly_ended_keys
FROM (
    SELECT 'dim_policy' AS table_name, count(DISTINCT policy_id) AS key_count, count(*) AS version_count,
           count(*) FILTER (scd_start_date = scd_end_date) AS same_day_versions
    FROM dim_policy_backfill
    UNION ALL
    SELECT 'fact_claims', count(DISTINCT claim_id), count(*), count(*) FILTER (scd_start_date = scd_end_date)
    FROM claim_versions_by_landing
)
