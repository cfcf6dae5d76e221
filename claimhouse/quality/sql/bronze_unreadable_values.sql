-- uses: flat_customers
WITH cells AS (
    SELECT 'agent' AS table_name, * FROM (UNPIVOT bronze_agent ON COLUMNS(*))
    UNION ALL SELECT 'customer', * FROM (UNPIVOT (SELECT * EXCLUDE (landed_at) FROM flat_customers) ON COLUMNS(*))
    UNION ALL SELECT 'policy', * FROM (UNPIVOT (SELECT * EXCLUDE (landed_at) FROM bronze_policy) ON COLUMNS(*))
    UNION ALL SELECT 'claims', * FROM (UNPIVOT (SELECT * EXCLUDE (landed_at) FROM bronze_claims) ON COLUMNS(*))
)
SELECT table_name, name AS column_name, value AS raw_value, count(*) AS row_count
FROM (SELECT *, trim(value, ' ') AS v FROM cells)
WHERE v <> ''
  AND NOT (regexp_matches(name, '_(score|amount)$') AND upper(v) IN ('N/A', 'UNKNOWN'))
  AND NOT (name = 'credit_score' AND upper(v) = 'NULL')
  AND CASE
      WHEN regexp_matches(name, 'date|customer_since')
          THEN try_cast(regexp_extract(v, '^\d{4}-\d\d-\d\d$') AS DATE) IS NULL
      WHEN regexp_matches(name, 'premium|_amount|deductible|coverage_limit')
          THEN try_cast(regexp_extract(v, '^[+-]?\d+(\.\d+)?$') AS DECIMAL(15, 2)) IS NULL
      WHEN name IN ('ytd_policies_written', 'policy_term_months', 'credit_score')
          THEN try_cast(regexp_extract(v, '^[+-]?\d+$') AS INT) IS NULL
      WHEN name = 'underwriting_score'
          THEN try_cast(regexp_extract(v, '^([+-]?\d+)(\.\d+)?$', 1) AS INT) IS NULL
  END
GROUP BY ALL
