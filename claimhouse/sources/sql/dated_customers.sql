-- The customer records that count: those with a key and an edit date.
-- uses: typed_customers
SELECT * FROM typed_customers WHERE trim(customer_id, ' ') <> '' AND modified_date IS NOT NULL
