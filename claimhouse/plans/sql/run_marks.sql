-- Each feed's Silver mark before and after each load.
-- uses: year_end_runs, feed_rows
SELECT *, lag(mark_after, 1, DATE '1900-01-01') OVER (PARTITION BY feed ORDER BY run_date) AS mark_before
FROM (
    SELECT run_date, feed, greatest(max(modified_date), DATE '1900-01-01') AS mark_after
    FROM (SELECT run_date, unnest(['customer', 'policy', 'claims']) AS feed FROM year_end_runs)
    LEFT JOIN feed_rows ON table_name = feed AND landed_at::DATE <= run_date AND trim(id, ' ') <> ''
    GROUP BY ALL
)
