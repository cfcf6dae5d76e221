-- The key, edit date and landing time of every row of the three incremental feeds.
-- uses: typed_customers, typed_policies, typed_claims
SELECT 'customer' AS table_name, customer_id AS id, modified_date, landed_at FROM typed_customers
UNION ALL SELECT 'policy', policy_id, modified_date, landed_at FROM typed_policies
UNION ALL SELECT 'claims', claim_id, modified_date, landed_at FROM typed_claims
