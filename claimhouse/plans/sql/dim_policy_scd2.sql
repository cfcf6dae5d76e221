-- uses: silver_policies_by_run
WITH openings AS (
    SELECT *, (annual_premium, policy_status, coverage_limit) AS tracked FROM silver_policies_by_run
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY policy_id ORDER BY run_date)
)
SELECT * EXCLUDE (created_date, modified_date, silver_load_date, run_date, tracked), run_date AS scd_start_date,
       lead(run_date, 1, DATE '9999-12-31') OVER (PARTITION BY policy_id ORDER BY run_date) AS scd_end_date,
       (scd_end_date = DATE '9999-12-31')::INT AS is_current, run_date AS gold_load_date
FROM openings
