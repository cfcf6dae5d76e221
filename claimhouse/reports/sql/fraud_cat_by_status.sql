-- uses: current_claims
SELECT claim_status, count(*) FILTER (fraud_flag = 'Y') AS fraud_claims, count(cat_event_name) AS cat_claims
FROM current_claims
GROUP BY ALL
