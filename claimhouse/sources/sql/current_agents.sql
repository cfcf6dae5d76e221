-- The latest row of each agent, typed and cleansed.
WITH ordered AS (SELECT * FROM bronze_agent WHERE trim(agent_id, ' ') <> '' ORDER BY ALL NULLS FIRST),
typed AS (
    SELECT * REPLACE (
               CASE WHEN trim(agent_phone, ' ') <> '' THEN regexp_replace(
                   right(regexp_replace(agent_phone, '[ .+()-]', '', 'g'), 10),
                   '(?s)^(.{0,3}?)(.{0,3}?)(.{0,4})$', '(\1) \2-\3'
               ) END AS agent_phone,
               CASE WHEN upper(trim(is_active, ' ')) = 'TRUE' THEN 1 ELSE 0 END AS is_active,
               try_cast(regexp_extract(ytd_policies_written, '^ *([+-]?\d+) *$', 1) AS INT) AS ytd_policies_written,
               try_cast(regexp_extract(ytd_premium_written, '^ *([+-]?\d+(\.\d+)?) *$', 1) AS DECIMAL(15, 2))
                   AS ytd_premium_written,
               try_cast(regexp_extract(hire_date, '^ *(\d{4}-\d\d-\d\d) *$', 1) AS DATE) AS hire_date,
               try_cast(regexp_extract(termination_date, '^ *(\d{4}-\d\d-\d\d) *$', 1) AS DATE) AS termination_date,
               try_cast(regexp_extract(created_date, '^ *(\d{4}-\d\d-\d\d) *$', 1) AS DATE) AS created_date,
               try_cast(regexp_extract(modified_date, '^ *(\d{4}-\d\d-\d\d) *$', 1) AS DATE) AS modified_date
           ),
           row_number() OVER () AS raw_order
    FROM ordered
)
SELECT * EXCLUDE (raw_order) FROM typed
QUALIFY row_number() OVER (PARTITION BY agent_id ORDER BY modified_date DESC NULLS LAST, raw_order DESC) = 1
