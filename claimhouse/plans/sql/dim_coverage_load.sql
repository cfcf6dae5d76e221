SELECT * EXCLUDE (source_coverage_code, created_date, modified_date) REPLACE (is_active::INT AS is_active),
       DATE '2025-12-31' AS gold_load_date
FROM coverages
