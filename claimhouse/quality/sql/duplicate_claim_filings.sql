-- uses: current_claims
SELECT claim_id, lag(claim_id) OVER w AS previous_claim_id, policy_id, peril_type, loss_date,
       (loss_date - lag(loss_date) OVER w)::INT AS days_apart, settlement_amount
FROM current_claims
WHERE trim(policy_id, ' ') <> '' AND trim(peril_type, ' ') <> '' AND loss_date IS NOT NULL
WINDOW w AS (PARTITION BY policy_id, peril_type ORDER BY loss_date, claim_id)
QUALIFY days_apart <= 2
