-- uses: silver_layer_run, gold_names, version_starts
SELECT run_date, gold_name AS table_name, silver_rows, 0::BIGINT AS null_pk,
       CASE WHEN silver_rows = 0 THEN 'FAIL' ELSE 'PASS' END AS check_status,
       CASE WHEN entity IN ('policy', 'claims') THEN (
           SELECT count(*)
           FROM version_starts v JOIN silver_layer_run p ON p.table_name = v.entity AND p.run_date = v.scd_start_date
           WHERE p.check_status = 'PASS' AND p.table_name = s.table_name AND p.run_date <= s.run_date
       ) ELSE silver_rows END AS gold_rows,
       silver_rows AS current_rows
FROM silver_layer_run s JOIN gold_names ON entity = s.table_name
