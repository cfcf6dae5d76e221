-- uses: stored_marks, feed_rows
SELECT m.table_name, mark AS old_mark, count(id) AS pending_rows, count(DISTINCT id) AS pending_keys,
       coalesce(max(modified_date)::TIMESTAMP, mark) AS new_mark
FROM stored_marks m LEFT JOIN feed_rows r
  ON m.table_name = 'silver_' || r.table_name AND trim(id, ' ') <> '' AND modified_date::TIMESTAMP > mark
WHERE m.table_name LIKE 'silver%'
GROUP BY m.table_name, mark
