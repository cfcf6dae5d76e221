-- uses: current_claims
SELECT claim_status, count(*) AS claim_count, count(*) FILTER (fraud_flag = 'Y') AS fraud_claims,
       count(cat_event_name) AS cat_claims, coalesce(sum(reserve_amount), 0)::DECIMAL(25, 2) AS reserve_total,
       coalesce(sum(settlement_amount), 0)::DECIMAL(25, 2) AS settlement_total
FROM current_claims
GROUP BY ALL
