WITH arrays AS (
    SELECT file_name,
           CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'ARRAY' THEN body::JSON::JSON[] END END AS items
    FROM customer_files
),
records AS (
    SELECT file_name, unnest(items) AS r FROM arrays
    WHERE list_bool_and([json_type(i) IS NOT DISTINCT FROM 'OBJECT' FOR i IN items])
)
SELECT file_name, r ->> 'id' AS customer_id, r ->> 'firstName' AS first_name, r ->> 'lastName' AS last_name,
       r ->> 'email' AS email, r ->> 'phone' AS phone, r ->> 'dateOfBirth' AS date_of_birth, r ->> 'gender' AS gender,
       r ->> '$.address.street' AS address_street, r ->> '$.address.suite' AS address_suite,
       r ->> '$.address.city' AS address_city, r ->> '$.address.state' AS address_state,
       r ->> '$.address.zipcode' AS zip_code, r ->> '$.profile.maritalStatus' AS marital_status,
       r ->> '$.profile.occupation' AS occupation, r ->> '$.profile.creditScore' AS credit_score,
       r ->> '$.profile.riskTier' AS risk_tier, r ->> '$.profile.preferredContact' AS preferred_contact,
       r ->> '$.profile.customerSince' AS customer_since, r ->> '$.meta.sourceSystem' AS source_system,
       r ->> '$.meta.createdDate' AS created_date, r ->> '$.meta.modifiedDate' AS modified_date
FROM records
