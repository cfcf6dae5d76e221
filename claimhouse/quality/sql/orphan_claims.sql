-- uses: current_claims, current_policies
SELECT claim_id, policy_id, loss_date, claim_status, settlement_amount, is_orphaned_claim
FROM current_claims ANTI JOIN current_policies USING (policy_id)
