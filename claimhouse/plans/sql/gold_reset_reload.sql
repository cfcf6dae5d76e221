-- uses: silver_counts_by_run, gold_names, version_starts
SELECT gold_name AS table_name,
       greatest((SELECT count(*) FROM version_starts v WHERE v.entity = g.entity), n) AS rows_before,
       0::BIGINT AS rows_after_reset, coalesce(n, 0) AS rows_reloaded, column_count,
       CASE WHEN entity IN ('policy', 'claims') AND n > 0 THEN DATE '2026-01-01' END AS first_start_date
FROM gold_names g LEFT JOIN silver_counts_by_run c ON entity = c.table_name AND run_date = DATE '2025-12-31'
