-- Every field of every line is checked against the column in its place in the source table.
WITH layouts AS (
    SELECT CASE table_name WHEN 'coverages' THEN 'coverage' ELSE replace(table_name, 'source_', '') END AS entity,
           column_name, data_type, ordinal_position AS place, count(*) OVER (PARTITION BY table_name) AS width
    FROM information_schema.columns
    WHERE table_name IN ('coverages', 'source_agent', 'source_policy', 'source_claims')
),
fields AS (
    SELECT *, string_split(line, '|') AS parts, parts[place] AS text
    FROM source_lines JOIN layouts USING (entity)
    WHERE line_no <> 1
),
checked AS (
    SELECT *, CASE
        WHEN len(parts) <> width THEN 'wrong field count'
        WHEN text = '' THEN CASE WHEN place <= 3 THEN 'missing ' || column_name END
        WHEN CASE data_type
            WHEN 'DATE' THEN try_cast(regexp_extract(text, '^ *(\d{4}-\d\d-\d\d) *$', 1) AS DATE) IS NULL
            WHEN 'INTEGER' THEN try_cast(regexp_extract(text, '^ *([+-]?\d+) *$', 1) AS INT) IS NULL
            WHEN 'DECIMAL(15,2)'
                THEN try_cast(regexp_extract(text, '^ *([+-]?\d+(\.\d+)?) *$', 1) AS DECIMAL(15, 2)) IS NULL
            WHEN 'BOOLEAN' THEN trim(text, ' ') NOT IN ('0', '1')
        END THEN 'unreadable ' || column_name
    END AS found
    FROM fields
)
SELECT entity, file_name, line_no, arg_min(found, place) AS problem
FROM checked
WHERE found IS NOT NULL
GROUP BY ALL
