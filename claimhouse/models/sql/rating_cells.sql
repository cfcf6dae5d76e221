-- The days of cover and the claims of each combination of line, state and payment plan.
-- uses: current_policies, current_claims
SELECT line_of_business, risk_state, payment_plan, sum(days)::BIGINT AS exposure_days,
       sum((SELECT count(*) FROM current_claims c WHERE c.policy_id = p.policy_id))::BIGINT AS claim_count
FROM (
    SELECT *, least(expiration_date, cancellation_date, DATE '2026-01-01') - effective_date AS days
    FROM current_policies
    WHERE expiration_date IS NOT NULL AND policy_term_months <= 12
) p
WHERE days > 0 AND trim(line_of_business, ' ') <> '' AND trim(risk_state, ' ') <> '' AND trim(payment_plan, ' ') <> ''
GROUP BY line_of_business, risk_state, payment_plan
