-- uses: policy_results
SELECT line_of_business, count(*) AS policy_count, sum(claims)::BIGINT AS claim_count,
       coalesce(sum(annual_premium), 0)::DECIMAL(25, 2) AS premium_total,
       sum(settled)::DECIMAL(25, 2) AS settlement_total,
       settlement_total::DOUBLE / nullif(premium_total, 0)::DOUBLE AS loss_ratio
FROM policy_results
GROUP BY line_of_business
