-- uses: current_customers
WITH RECURSIVE contacts AS (
    FROM (
        SELECT customer_id, 'email' AS kind, lower(trim(email, ' ')) AS contact
        FROM current_customers WHERE trim(email, ' ') <> ''
        UNION ALL
        SELECT customer_id, 'phone', phone FROM current_customers
        WHERE regexp_full_match(phone, '\(\d{3}\) \d{3}-\d{4}')
    )
    QUALIFY count(*) OVER (PARTITION BY kind, contact) <= 5
),
reached(customer_id, other_id) AS (
    SELECT customer_id, customer_id FROM current_customers
    UNION
    SELECT r.customer_id, b.customer_id
    FROM reached r JOIN contacts a ON a.customer_id = r.other_id JOIN contacts b USING (kind, contact)
)
SELECT customer_id, min(other_id) AS cluster_id, count(*) AS cluster_size FROM reached GROUP BY ALL
