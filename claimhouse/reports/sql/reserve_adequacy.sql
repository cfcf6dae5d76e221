-- uses: current_claims, daily_claims
WITH first_reserves AS (
    SELECT claim_id, arg_min(reserve_amount, modified_date) AS first_reserve
    FROM daily_claims WHERE reserve_amount > 0 GROUP BY ALL
)
SELECT peril_type, count(*) AS claim_count, sum(first_reserve)::DECIMAL(25, 2) AS first_reserve_total,
       sum(settlement_amount)::DECIMAL(25, 2) AS settlement_total,
       settlement_total::DOUBLE / first_reserve_total::DOUBLE AS development_ratio,
       count(*) FILTER (settlement_amount > first_reserve) AS under_reserved_claims
FROM current_claims JOIN first_reserves USING (claim_id)
WHERE claim_status = 'Closed' AND settlement_amount IS NOT NULL
GROUP BY peril_type
