-- uses: current_claims
SELECT count(*) AS total_claims,
       count(*) FILTER (claim_status = 'Open') AS open_claims,
       count(*) FILTER (fraud_flag = 'Y') AS fraud_claims,
       count(cat_event_name) AS cat_claims,
       avg(close_date - loss_date) AS avg_settlement_days
FROM current_claims
