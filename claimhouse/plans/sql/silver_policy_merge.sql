-- uses: silver_policies_by_run
SELECT * EXCLUDE (run_date) FROM silver_policies_by_run WHERE run_date = DATE '2025-12-31'
