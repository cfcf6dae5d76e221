-- uses: current_claims, current_policies
SELECT (SELECT coalesce(sum(annual_premium), 0)::DECIMAL(25, 2) FROM current_policies) AS total_premiums,
       (SELECT count(*) FROM current_policies) AS total_policies,
       count(*) AS total_claims,
       coalesce(sum(settlement_amount), 0)::DOUBLE
           / (SELECT nullif(sum(annual_premium), 0)::DOUBLE FROM current_policies) AS loss_ratio,
       count(*) FILTER (claim_status = 'Open') AS open_claims,
       avg(close_date - loss_date) AS avg_settlement_days
FROM current_claims
