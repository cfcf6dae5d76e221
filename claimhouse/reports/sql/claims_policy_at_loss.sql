-- uses: current_claims, dated_policies
SELECT c.claim_id, c.policy_id, c.loss_date, p.modified_date AS policy_modified_date, p.policy_status,
       p.annual_premium, p.deductible, p.coverage_limit
FROM current_claims c LEFT JOIN dated_policies p ON p.policy_id = c.policy_id AND p.modified_date <= c.loss_date
QUALIFY row_number() OVER (PARTITION BY c.claim_id ORDER BY p.modified_date DESC, p.landed_at DESC) = 1
