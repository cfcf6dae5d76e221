-- uses: dim_policy_backfill, fact_claims_backfill
WITH versions(table_name, scd_start_date, status, is_current, customer_id, amount) AS (
    SELECT 'dim_policy', scd_start_date, policy_status, is_current, customer_id, annual_premium FROM dim_policy_backfill
    UNION ALL
    SELECT 'fact_claims', scd_start_date, claim_status, is_current, customer_id, settlement_amount
    FROM fact_claims_backfill
)
SELECT table_name, scd_start_date, status, count(*) AS version_count, count(*) FILTER (is_current = 1) AS current_count,
       count(*) FILTER (coalesce(trim(customer_id, ' '), '') = '') AS blank_customers,
       coalesce(sum(amount) FILTER (is_current = 1), 0)::DECIMAL(25, 2) AS current_amount
FROM versions
GROUP BY ALL
