-- uses: flat_customers, orphan_claims, claims_on_cancelled_policies
SELECT 'customer' AS table_name, 'duplicate_record' AS issue,
       count(*) - count(DISTINCT (customer_id, landed_at)) AS issue_count
FROM flat_customers WHERE trim(customer_id, ' ') <> ''
UNION ALL SELECT 'customer', 'missing_phone', count(*) FROM flat_customers WHERE coalesce(trim(phone, ' '), '') = ''
UNION ALL SELECT 'customer', 'missing_zip', count(*) FROM flat_customers WHERE coalesce(trim(zip_code, ' '), '') = ''
UNION ALL SELECT 'customer', 'invalid_credit_score', count(*)
FROM flat_customers WHERE upper(trim(credit_score, ' ')) IN ('N/A', 'UNKNOWN', 'NULL')
UNION ALL SELECT 'policy', 'invalid_underwriting_score', count(*)
FROM bronze_policy WHERE upper(trim(underwriting_score, ' ')) IN ('N/A', 'UNKNOWN')
UNION ALL SELECT 'claims', 'missing_reserve', count(*)
FROM bronze_claims WHERE upper(trim(reserve_amount, ' ')) IN ('N/A', 'UNKNOWN')
UNION ALL SELECT 'claims', 'orphan_claim', count(*) FROM orphan_claims
UNION ALL SELECT 'claims', 'cancelled_policy', count(*) FROM claims_on_cancelled_policies
