-- The rows in each Silver table after each load, if no check stops it.
-- uses: year_end_runs, current_agents, silver_customers_by_run, silver_policies_by_run, silver_claims_by_run
SELECT run_date, 'coverage' AS table_name, (SELECT count(*) FROM coverages) AS n FROM year_end_runs
UNION ALL SELECT run_date, 'agent', (SELECT count(*) FROM current_agents) FROM year_end_runs
UNION ALL SELECT run_date, 'customer', count(*) FROM silver_customers_by_run GROUP BY run_date
UNION ALL SELECT run_date, 'policy', count(*) FROM silver_policies_by_run GROUP BY run_date
UNION ALL SELECT run_date, 'claims', count(*) FROM silver_claims_by_run GROUP BY run_date
