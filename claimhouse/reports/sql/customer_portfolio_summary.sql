-- uses: current_customers, policy_results
SELECT customer_id, risk_tier, count(*) FILTER (policy_status = 'Active') AS active_policies,
       count(policy_id) AS policy_count, coalesce(sum(claims), 0)::BIGINT AS claim_count,
       coalesce(sum(annual_premium), 0)::DECIMAL(25, 2) AS premium_total,
       coalesce(sum(settled), 0)::DECIMAL(25, 2) AS settlement_total,
       settlement_total::DOUBLE / nullif(premium_total, 0)::DOUBLE AS loss_ratio,
       max(last_loss) AS last_loss_date
FROM current_customers LEFT JOIN policy_results USING (customer_id)
GROUP BY customer_id, risk_tier
