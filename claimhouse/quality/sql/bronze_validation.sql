WITH cells AS (
    SELECT 'coverage' AS table_name, coverage_id AS id, coalesce(coverage_name, '') AS coverage_name FROM coverages
    UNION ALL BY NAME
    SELECT 'agent' AS table_name, agent_id AS id, coalesce(agent_first_name, '') AS first_name FROM bronze_agent
    UNION ALL BY NAME
    SELECT 'customer' AS table_name, customer_id AS id, coalesce(COLUMNS('first_name|email'), '') AS "\0"
    FROM bronze_customer
    UNION ALL BY NAME
    SELECT 'policy' AS table_name, policy_id AS id, coalesce(COLUMNS('customer_id|annual_premium'), '') AS "\0"
    FROM bronze_policy
    UNION ALL BY NAME
    SELECT 'claims' AS table_name, claim_id AS id, coalesce(COLUMNS('policy_id|loss_date'), '') AS "\0"
    FROM bronze_claims
)
SELECT t AS table_name, count(cells.table_name) AS row_count,
       count(cells.table_name) FILTER (coalesce(trim(id, ' '), '') = '') AS null_pk,
       row_count - count(DISTINCT id) AS duplicate_pk,
       CASE WHEN t = 'coverage' THEN count(*) FILTER (trim(coverage_name, ' ') = '') END AS null_coverage_name,
       CASE WHEN t IN ('agent', 'customer') THEN count(*) FILTER (trim(first_name, ' ') = '') END AS null_first_name,
       CASE WHEN t = 'customer' THEN count(*) FILTER (trim(email, ' ') = '') END AS null_email,
       CASE WHEN t = 'policy' THEN count(*) FILTER (trim(customer_id, ' ') = '') END AS null_customer_id,
       CASE WHEN t = 'policy' THEN count(*) FILTER (trim(annual_premium, ' ') = '') END AS null_annual_premium,
       CASE WHEN t = 'claims' THEN count(*) FILTER (trim(policy_id, ' ') = '') END AS null_policy_id,
       CASE WHEN t = 'claims' THEN count(*) FILTER (trim(loss_date, ' ') = '') END AS null_loss_date,
       CASE WHEN row_count = 0 OR null_pk > 0 OR null_customer_id > 0 THEN 'FAIL' ELSE 'PASS' END AS check_status
FROM (VALUES ('coverage'), ('agent'), ('customer'), ('policy'), ('claims')) names(t)
LEFT JOIN cells ON cells.table_name = t
GROUP BY t
