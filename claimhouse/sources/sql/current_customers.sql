-- The latest record of each customer.
-- uses: dated_customers
SELECT * EXCLUDE (raw_order) FROM dated_customers
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY modified_date DESC, landed_at DESC, raw_order DESC) = 1
