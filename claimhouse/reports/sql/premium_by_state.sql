-- uses: current_policies
SELECT risk_state, count(*) AS policy_count, coalesce(sum(annual_premium), 0)::DECIMAL(25, 2) AS premium_total
FROM current_policies
GROUP BY ALL
