-- Each entity's field types are spelled as letters: text, date, money, bit and integer.
WITH layouts(entity, types, amount_field) AS (
    VALUES ('coverage', 'ttttmmmmdbtdd', 6), ('agent', 'ttttttttttttddbimdd', 17),
           ('policy', 'tttttttddimmmmtdtttdd', 11), ('claims', 'tttdddtttttdttttttdd', NULL)
),
checked AS (
    SELECT entity, file_name, line_no, string_split(line, '|') AS f,
           len(f) = len(types) AND f[1] <> '' AND f[2] <> '' AND f[3] <> '' AND list_bool_and([
               f[i] = '' OR CASE types[i]
                   WHEN 'd' THEN try_cast(regexp_extract(f[i], '^ *(\d{4}-\d\d-\d\d) *$', 1) AS DATE) IS NOT NULL
                   WHEN 'i' THEN try_cast(regexp_extract(f[i], '^ *([+-]?\d+) *$', 1) AS INT) IS NOT NULL
                   WHEN 'm' THEN try_cast(regexp_extract(f[i], '^ *([+-]?\d+(\.\d+)?) *$', 1) AS DECIMAL(15, 2))
                       IS NOT NULL
                   WHEN 'b' THEN trim(f[i], ' ') IN ('0', '1')
                   ELSE true END
               FOR i IN generate_series(1, len(types))
           ]) AS valid
    FROM source_lines JOIN layouts USING (entity)
    WHERE line_no <> 1
),
judged AS (
    SELECT *, valid AND row_number() OVER (PARTITION BY entity, valid, f[1] ORDER BY file_name, line_no) = 1 AS loaded
    FROM checked
)
SELECT entity, count(*) FILTER (loaded) AS loaded_rows, count(*) FILTER (NOT valid) AS rejected_lines,
       count(*) FILTER (valid AND NOT loaded) AS duplicate_lines,
       max(try_cast(f[-1] AS DATE)) FILTER (loaded) AS max_modified,
       (sum(try_cast(f[amount_field] AS DECIMAL(15, 2))) FILTER (loaded))::DECIMAL(25, 2) AS amount_total
FROM layouts LEFT JOIN judged USING (entity)
GROUP BY ALL
