-- uses: run_marks, dated_customers, dated_policies, dated_claims
WITH landed(table_name, record_id, modified_date, detail, amount, landed_at, raw_order) AS (
    SELECT 'customer', customer_id, modified_date, occupation, NULL, landed_at, raw_order FROM dated_customers
    UNION ALL
    SELECT 'policy', policy_id, modified_date, policy_status, annual_premium, landed_at, NULL FROM dated_policies
    UNION ALL
    SELECT 'claims', claim_id, modified_date, claim_status, reserve_amount, landed_at, NULL FROM dated_claims
)
SELECT table_name, record_id, modified_date, detail, amount
FROM landed JOIN run_marks ON feed = table_name AND landed_at::DATE <= run_date AND modified_date >= mark_before
QUALIFY row_number() OVER (
    PARTITION BY table_name, record_id ORDER BY modified_date DESC, landed_at DESC, raw_order DESC
) = 1
