-- A bad row is seen by all later runs too, so a table stays as its last passed run left it.
-- uses: year_end_runs, run_marks, silver_counts_by_run
WITH landed(source, day, good) AS (
    SELECT 'coverage', DATE '1900-01-01', trim(coverage_id, ' ') <> '' FROM coverages
    UNION ALL SELECT 'agent', DATE '1900-01-01', trim(agent_id, ' ') <> '' FROM bronze_agent
    UNION ALL SELECT 'customer', landed_at::DATE, trim(customer_id, ' ') <> '' FROM bronze_customer
    UNION ALL SELECT 'policy', landed_at::DATE, trim(policy_id, ' ') <> '' AND trim(customer_id, ' ') <> ''
    FROM bronze_policy
    UNION ALL SELECT 'claims', landed_at::DATE, trim(claim_id, ' ') <> '' FROM bronze_claims
),
checks AS (
    SELECT run_date, table_name, count(source) AS bronze_rows, bool_and(coalesce(good, false)) AS passed
    FROM (SELECT run_date, unnest(['coverage', 'agent', 'customer', 'policy', 'claims']) AS table_name
          FROM year_end_runs)
    LEFT JOIN landed ON source = table_name AND day <= run_date
    GROUP BY ALL
),
runs AS (
    SELECT *, max(CASE WHEN passed THEN run_date END) OVER (PARTITION BY table_name ORDER BY run_date) AS last_passed
    FROM checks
)
SELECT r.run_date, r.table_name, CASE WHEN passed THEN 'PASS' ELSE 'FAIL' END AS check_status, bronze_rows,
       coalesce(c.n, 0) AS silver_rows,
       CASE WHEN r.table_name NOT IN ('coverage', 'agent') THEN coalesce(mark_after, DATE '1900-01-01')::TIMESTAMP END
           AS mark
FROM runs r
LEFT JOIN silver_counts_by_run c ON c.table_name = r.table_name AND c.run_date = last_passed
LEFT JOIN run_marks m ON m.feed = r.table_name AND m.run_date = last_passed
