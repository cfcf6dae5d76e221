-- uses: current_policies
SELECT year(expiration_date)::INT AS expiry_year, line_of_business, count(*) AS due_policies,
       count(*) FILTER (renewed) AS renewed_policies, avg(renewed::INT) AS retention
FROM (
    SELECT *, trim(customer_id, ' ') <> '' AND trim(coverage_id, ' ') <> '' AND EXISTS (
        FROM current_policies n
        WHERE n.customer_id = p.customer_id AND n.coverage_id = p.coverage_id
          AND n.effective_date = p.expiration_date AND n.policy_id <> p.policy_id
    ) AS renewed
    FROM current_policies p
    WHERE expiration_date <= DATE '2025-12-31' AND policy_status IS DISTINCT FROM 'Cancelled'
)
GROUP BY ALL
