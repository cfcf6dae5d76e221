-- uses: feed_rows
WITH once AS (SELECT DISTINCT * FROM feed_rows WHERE table_name <> 'customer' AND trim(id, ' ') <> ''),
judged AS (
    SELECT *,
           (SELECT coalesce(max(e.modified_date), DATE '1900-01-01') FROM once e
            WHERE e.table_name = r.table_name AND e.landed_at < r.landed_at) AS mark,
           NOT EXISTS (FROM once e WHERE e.table_name = r.table_name AND e.id = r.id
                       AND e.modified_date = r.modified_date AND e.landed_at < r.landed_at) AS unseen
    FROM once r
)
SELECT table_name, landed_at, mark, count(*) AS row_count, count(*) - count(modified_date) AS undated_rows,
       count(*) FILTER (modified_date <= mark) AS behind_rows, count(*) FILTER (modified_date = mark) AS on_mark_rows,
       count(*) FILTER (modified_date <= mark AND unseen) AS unseen_rows,
       (max(mark - modified_date) FILTER (modified_date <= mark))::INT AS max_days_behind
FROM judged
GROUP BY ALL
