-- Silver customers as each load leaves them.
-- uses: year_end_runs, run_marks, dated_customers
SELECT c.* EXCLUDE (landed_at, raw_order), r.run_date AS silver_load_date, r.run_date
FROM dated_customers c
JOIN run_marks m ON feed = 'customer' AND landed_at::DATE <= m.run_date AND modified_date > mark_before
JOIN year_end_runs r ON m.run_date <= r.run_date
QUALIFY row_number() OVER (
    PARTITION BY r.run_date, customer_id ORDER BY modified_date DESC, landed_at DESC, raw_order DESC
) = 1
