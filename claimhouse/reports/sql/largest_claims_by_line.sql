-- uses: current_claims, current_policies
SELECT line_of_business, loss_year,
       (row_number() OVER (PARTITION BY line_of_business, loss_year ORDER BY incurred DESC, claim_id))::INT AS place,
       claim_id, policy_id, peril_type, incurred
FROM (
    SELECT *, year(loss_date)::INT AS loss_year,
           coalesce(settlement_amount, 0)::DECIMAL(24, 2) + coalesce(reserve_amount, 0) AS incurred
    FROM current_claims JOIN current_policies USING (policy_id)
)
WHERE incurred > 0 AND loss_year IS NOT NULL
QUALIFY place <= 10
