-- uses: current_agents, policy_results
SELECT *, rank() OVER (ORDER BY premium_total DESC) AS premium_rank
FROM (
    SELECT agent_id, agency_name, count(*) FILTER (policy_status = 'Cancelled') AS cancelled_policies,
           count(policy_id) AS policy_count, coalesce(sum(claims), 0)::BIGINT AS claim_count,
           coalesce(sum(annual_premium), 0)::DECIMAL(25, 2) AS premium_total,
           coalesce(sum(settled), 0)::DECIMAL(25, 2) AS settlement_total,
           settlement_total::DOUBLE / nullif(premium_total, 0)::DOUBLE AS loss_ratio
    FROM current_agents LEFT JOIN policy_results USING (agent_id)
    GROUP BY agent_id, agency_name
)
