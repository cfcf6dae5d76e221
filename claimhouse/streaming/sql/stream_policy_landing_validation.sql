SELECT landed_at, count(*) AS row_count, count(*) FILTER (coalesce(trim(policy_id, ' '), '') = '') AS null_pk,
       count(*) - count(DISTINCT policy_id) AS duplicate_pk,
       count(*) FILTER (coalesce(trim(customer_id, ' '), '') = '') AS null_customer_id,
       count(*) FILTER (coalesce(trim(annual_premium, ' '), '') = '') AS null_annual_premium,
       CASE WHEN null_pk + null_customer_id > 0 THEN 'FAIL' ELSE 'PASS' END AS check_status
FROM bronze_policy
GROUP BY landed_at
