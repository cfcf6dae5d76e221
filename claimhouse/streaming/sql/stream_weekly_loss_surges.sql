-- uses: first_landed_claims, current_policies
SELECT date_trunc('week', loss_date)::DATE AS week_start, risk_state, count(*) AS new_claims,
       count(cat_event_name) AS cat_claims
FROM first_landed_claims LEFT JOIN current_policies USING (policy_id)
WHERE loss_date IS NOT NULL
GROUP BY ALL
