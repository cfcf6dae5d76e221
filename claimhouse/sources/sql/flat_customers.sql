-- Every landed customer record, flat and raw.
SELECT customer_id, first_name, last_name, email, phone, date_of_birth, gender, address.street AS address_street,
       address.suite AS address_suite, address.city AS address_city, address.state AS address_state,
       address.zipcode AS zip_code, profile.*, meta.*, landed_at
FROM bronze_customer
