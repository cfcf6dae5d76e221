-- uses: current_policies
WITH RECURSIVE links AS (
    SELECT p.policy_id, p.annual_premium, min(e.policy_id) AS previous_policy_id
    FROM current_policies p LEFT JOIN current_policies e
      ON e.customer_id = p.customer_id AND e.coverage_id = p.coverage_id AND e.expiration_date = p.effective_date
     AND e.effective_date < p.effective_date AND trim(e.customer_id, ' ') <> '' AND trim(e.coverage_id, ' ') <> ''
    GROUP BY ALL
),
chains AS (
    SELECT policy_id, previous_policy_id, policy_id AS first_policy_id, 1 AS term_no, annual_premium AS first_premium
    FROM links WHERE previous_policy_id IS NULL
    UNION ALL
    SELECT l.policy_id, l.previous_policy_id, c.first_policy_id, c.term_no + 1, c.first_premium
    FROM links l JOIN chains c ON l.previous_policy_id = c.policy_id
)
SELECT * FROM chains
