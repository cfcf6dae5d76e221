-- uses: bronze_customer_ingest
WITH landed(source, id, good, loads, amount) AS (
    SELECT 'coverage', coverage_id, true, true, max_limit FROM coverages
    UNION ALL SELECT 'agent', agent_id, true, true, NULL FROM source_agent
    UNION ALL
    SELECT 'customer', customer_id, true,
           try_cast(regexp_extract(modified_date, '^ *(\d{4}-\d\d-\d\d) *$', 1) AS DATE) > DATE '1900-01-01', NULL
    FROM bronze_customer_ingest
    UNION ALL SELECT 'policy', policy_id, trim(customer_id, ' ') <> '', true, annual_premium
    FROM source_policy WHERE modified_date > DATE '1900-01-01'
    UNION ALL
    SELECT 'claims', claim_id, true, true,
           try_cast(regexp_extract(settlement_amount, '^ *([+-]?\d+(\.\d+)?) *$', 1) AS DECIMAL(15, 2))
    FROM source_claims WHERE modified_date > DATE '1900-01-01'
)
SELECT entity, count(source) AS bronze_rows,
       CASE WHEN bool_and(coalesce(good AND trim(id, ' ') <> '', false)) THEN 'PASS' ELSE 'FAIL' END AS bronze_status,
       CASE WHEN bronze_status = 'PASS' THEN count(DISTINCT id) FILTER (loads) ELSE 0 END AS silver_rows,
       CASE WHEN silver_rows > 0 THEN 'PASS' ELSE 'FAIL' END AS silver_status, silver_rows AS gold_rows,
       (CASE WHEN entity IN ('agent', 'customer') THEN NULL
             WHEN silver_rows > 0 THEN coalesce(sum(amount), 0) ELSE 0 END)
           ::DECIMAL(25, 2) AS gold_amount
FROM (VALUES ('coverage'), ('agent'), ('customer'), ('policy'), ('claims')) names(entity)
LEFT JOIN landed ON source = entity
GROUP BY entity
