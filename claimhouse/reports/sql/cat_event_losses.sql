-- uses: current_claims, current_policies
SELECT cat_event_name, risk_state, count(*) AS claim_count,
       count(DISTINCT policy_id) FILTER (trim(policy_id, ' ') <> '') AS policy_count,
       min(loss_date) AS first_loss_date, max(loss_date) AS last_loss_date,
       coalesce(sum(settlement_amount), 0)::DECIMAL(25, 2) AS settlement_total,
       coalesce(sum(reserve_amount), 0)::DECIMAL(25, 2) AS reserve_total
FROM current_claims LEFT JOIN current_policies USING (policy_id)
WHERE cat_event_name IS NOT NULL
GROUP BY ALL
