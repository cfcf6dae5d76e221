-- uses: current_claims, daily_claims
WITH valuations AS (
    SELECT claim_id, year(loss_date) AS loss_year, make_date(unnest(range(year(loss_date), 2026)), 12, 31) AS day
    FROM current_claims
)
SELECT loss_year::INT AS loss_year, (year(day) - loss_year)::INT AS development_year, count(*) AS claim_count,
       coalesce(sum(settlement_amount), 0)::DECIMAL(25, 2) AS settled_total,
       coalesce(sum(reserve_amount), 0)::DECIMAL(25, 2) AS reserve_total
FROM valuations v ASOF JOIN daily_claims h ON v.claim_id = h.claim_id AND v.day >= h.modified_date
GROUP BY ALL
