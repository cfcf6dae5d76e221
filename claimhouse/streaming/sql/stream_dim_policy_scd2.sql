-- uses: dim_policy_backfill
SELECT * FROM dim_policy_backfill
