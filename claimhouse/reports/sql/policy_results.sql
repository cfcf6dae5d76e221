-- Each policy with the totals of its claims.
-- uses: current_claims, current_policies
SELECT p.*, count(c.claim_id) AS claims, coalesce(sum(c.settlement_amount), 0) AS settled, max(c.loss_date) AS last_loss
FROM current_policies p LEFT JOIN current_claims c USING (policy_id)
GROUP BY ALL
