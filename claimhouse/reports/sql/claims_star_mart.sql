-- uses: current_claims, current_policies, current_customers, current_agents
SELECT c.claim_id, c.policy_id, c.loss_date, c.peril_type, c.claim_status, c.reserve_amount, c.settlement_amount,
       p.line_of_business, p.policy_status, p.risk_state, p.customer_id, p.agent_id, p.coverage_id, u.risk_tier,
       u.credit_score, u.address_state AS customer_state, a.agency_name, v.coverage_name, v.coverage_type
FROM current_claims c
LEFT JOIN current_policies p ON p.policy_id = c.policy_id
LEFT JOIN current_customers u ON u.customer_id = p.customer_id
LEFT JOIN current_agents a ON a.agent_id = p.agent_id
LEFT JOIN coverages v ON v.coverage_id = p.coverage_id
