-- uses: current_claims, current_policies
SELECT claim_id, policy_id, loss_date, claim_status, settlement_amount, cancellation_date,
       loss_date > cancellation_date AS loss_after_cancellation
FROM current_claims JOIN current_policies USING (policy_id)
WHERE policy_status = 'Cancelled'
