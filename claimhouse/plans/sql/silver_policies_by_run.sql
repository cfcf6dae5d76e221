-- Silver policies as each load leaves them.
-- uses: year_end_runs, run_marks, dated_policies
SELECT p.* EXCLUDE (landed_at), m.run_date AS silver_load_date, r.run_date
FROM dated_policies p
JOIN run_marks m ON feed = 'policy' AND landed_at::DATE <= m.run_date AND modified_date > mark_before
JOIN year_end_runs r ON m.run_date <= r.run_date
QUALIFY row_number() OVER (PARTITION BY r.run_date, policy_id ORDER BY modified_date DESC, landed_at DESC) = 1
