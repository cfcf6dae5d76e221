-- uses: silver_customer_merge
SELECT * EXCLUDE (source_system, silver_load_date), DATE '2025-12-31' AS gold_load_date FROM silver_customer_merge
