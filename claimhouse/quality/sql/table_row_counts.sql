SELECT 'source_coverage' AS table_name, count(*) AS row_count FROM coverages
UNION ALL SELECT 'source_agent', count(*) FROM source_agent
UNION ALL SELECT 'source_policy', count(*) FROM source_policy
UNION ALL SELECT 'source_claims', count(*) FROM source_claims
UNION ALL SELECT 'bronze_coverage', count(*) FROM coverages
UNION ALL SELECT 'bronze_agent', count(*) FROM bronze_agent
UNION ALL SELECT 'bronze_customer', count(*) FROM bronze_customer
UNION ALL SELECT 'bronze_policy', count(*) FROM bronze_policy
UNION ALL SELECT 'bronze_claims', count(*) FROM bronze_claims
