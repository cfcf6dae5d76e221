-- uses: year_end_runs, dim_policy_scd2, claim_versions_by_run
WITH policies AS (
    SELECT run_date, coalesce(sum(annual_premium), 0)::DECIMAL(25, 2) AS premiums, count(policy_id) AS policies
    FROM year_end_runs LEFT JOIN dim_policy_scd2 ON scd_start_date <= run_date AND run_date < scd_end_date
    GROUP BY ALL
)
SELECT p.run_date AS as_of, premiums AS total_premiums, policies AS total_policies, count(claim_id) AS total_claims,
       coalesce(sum(settlement_amount), 0)::DOUBLE / nullif(premiums, 0)::DOUBLE AS loss_ratio,
       count(*) FILTER (claim_status = 'Open') AS open_claims, avg(close_date - loss_date) AS avg_settlement_days
FROM policies p LEFT JOIN claim_versions_by_run ON scd_start_date <= p.run_date AND p.run_date < scd_end_date
GROUP BY p.run_date, premiums, policies
