-- Every landed customer record, typed and cleansed, with its place in the order of the raw values.
-- uses: flat_customers
WITH ordered AS (SELECT * FROM flat_customers ORDER BY ALL NULLS FIRST)
SELECT * REPLACE (
           CASE WHEN trim(phone, ' ') <> '' THEN regexp_replace(
               right(regexp_replace(phone, '[ .+()-]', '', 'g'), 10), '(?s)^(.{0,3}?)(.{0,3}?)(.{0,4})$', '(\1) \2-\3'
           ) END AS phone,
           upper(left(trim(address_city, ' '), 1)) || lower(substr(trim(address_city, ' '), 2)) AS address_city,
           upper(trim(address_state, ' ')) AS address_state,
           CASE WHEN trim(zip_code, ' ') <> '' THEN left(regexp_replace(zip_code, '[ -]', '', 'g'), 5) END AS zip_code,
           try_cast(regexp_extract(credit_score, '^ *([+-]?\d+) *$', 1) AS INT) AS credit_score,
           try_cast(regexp_extract(date_of_birth, '^ *(\d{4}-\d\d-\d\d) *$', 1) AS DATE) AS date_of_birth,
           try_cast(regexp_extract(customer_since, '^ *(\d{4}-\d\d-\d\d) *$', 1) AS DATE) AS customer_since,
           try_cast(regexp_extract(created_date, '^ *(\d{4}-\d\d-\d\d) *$', 1) AS DATE) AS created_date,
           try_cast(regexp_extract(modified_date, '^ *(\d{4}-\d\d-\d\d) *$', 1) AS DATE) AS modified_date
       ),
       row_number() OVER () AS raw_order
FROM ordered
