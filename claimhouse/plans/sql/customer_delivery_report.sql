SELECT file_name, strlen(body)::INT AS size_in_bytes,
       CASE WHEN len([i FOR i IN items IF json_type(i) = 'OBJECT']) = len(items) THEN len(items)::INT END
           AS record_count
FROM (
    SELECT *,
           CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'ARRAY' THEN body::JSON::JSON[] END END AS items
    FROM customer_files
)
