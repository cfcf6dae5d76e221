-- uses: typed_customers
SELECT customer_id, landed_at, phone, zip_code, address_city, address_state FROM typed_customers
