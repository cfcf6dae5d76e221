-- The claim versions that the three loads open, without dimension keys.
-- uses: silver_claims_by_run
WITH openings AS (
    SELECT *, (claim_status, coalesce(reserve_amount, 0), coalesce(settlement_amount, 0), coalesce(fraud_flag, 'N'))
               AS tracked
    FROM silver_claims_by_run
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY claim_id ORDER BY run_date)
)
SELECT *, run_date AS scd_start_date,
       lead(run_date, 1, DATE '9999-12-31') OVER (PARTITION BY claim_id ORDER BY run_date) AS scd_end_date,
       (scd_end_date = DATE '9999-12-31')::INT AS is_current
FROM openings
