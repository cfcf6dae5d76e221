-- uses: current_claims, current_policies
SELECT claim_id, name AS rule, policy_id
FROM (UNPIVOT (
    SELECT claim_id, policy_id, fnol_date < loss_date AS notice_before_loss,
           close_date < loss_date AS closed_before_loss, loss_date < effective_date AS loss_before_term,
           loss_date >= expiration_date AS loss_after_term, settlement_amount > coverage_limit AS over_limit
    FROM current_claims LEFT JOIN current_policies USING (policy_id)
) ON COLUMNS(* EXCLUDE (claim_id, policy_id)))
WHERE value
