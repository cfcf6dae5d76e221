-- uses: typed_policies
WITH dated AS (
    SELECT *, nullif(policy_status, '') AS status,
           [coalesce(policy_number, ''), coalesce(customer_id, ''), coalesce(agent_id, ''), coalesce(coverage_id, ''),
            coalesce(line_of_business, ''), coalesce(payment_plan, ''), coalesce(cancellation_reason, ''),
            coalesce(risk_state, ''),
            (effective_date, expiration_date, policy_term_months, monthly_premium, deductible, cancellation_date,
             underwriting_score)::VARCHAR] AS untracked
    FROM typed_policies WHERE trim(policy_id, ' ') <> '' AND modified_date IS NOT NULL
),
o AS (SELECT DISTINCT ON (policy_id) * FROM dated WHERE landed_at < DATE '2025-01-01'
      ORDER BY modified_date DESC, landed_at DESC),
n AS (SELECT DISTINCT ON (policy_id) * FROM dated ORDER BY modified_date DESC, landed_at DESC)
SELECT policy_id,
       CASE WHEN NOT known THEN 'new' WHEN premium_changed OR status_changed OR limit_changed THEN 'changed'
            WHEN other_changed THEN 'untracked' ELSE 'unchanged' END AS change_type,
       premium_changed, status_changed, limit_changed, old_premium, new_premium
FROM (
    SELECT n.policy_id, o.policy_id IS NOT NULL AS known, o.untracked <> n.untracked AS other_changed,
           CASE WHEN known THEN o.annual_premium IS DISTINCT FROM n.annual_premium END AS premium_changed,
           CASE WHEN known THEN o.status IS DISTINCT FROM n.status END AS status_changed,
           CASE WHEN known THEN o.coverage_limit IS DISTINCT FROM n.coverage_limit END AS limit_changed,
           o.annual_premium AS old_premium, n.annual_premium AS new_premium
    FROM n LEFT JOIN o ON o.policy_id = n.policy_id
)
