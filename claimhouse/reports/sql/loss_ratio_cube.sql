-- uses: policy_results
SELECT grouping(line_of_business, risk_state, policy_year)::INT AS rollup_level,
       line_of_business, risk_state, policy_year, count(*) AS policy_count, sum(claims)::BIGINT AS claim_count,
       coalesce(sum(annual_premium), 0)::DECIMAL(25, 2) AS premium_total,
       sum(settled)::DECIMAL(25, 2) AS settlement_total,
       settlement_total::DOUBLE / nullif(premium_total, 0)::DOUBLE AS loss_ratio
FROM (SELECT *, year(effective_date)::INT AS policy_year FROM policy_results)
GROUP BY CUBE (line_of_business, risk_state, policy_year)
HAVING count(*) > 0
