-- Each claim is valued by the version whose period holds the year's last day.
-- uses: fact_claims_backfill
SELECT loss_year, (year - loss_year)::INT AS development_year, count(*) AS claim_count,
       coalesce(sum(settlement_amount), 0)::DECIMAL(25, 2) AS settled_total,
       coalesce(sum(reserve_amount), 0)::DECIMAL(25, 2) AS reserve_total
FROM fact_claims_backfill
JOIN (
    SELECT claim_id, year(loss_date)::INT AS loss_year, unnest(generate_series(year(loss_date), 2025)) AS year
    FROM fact_claims_backfill
    WHERE is_current = 1
) USING (claim_id)
WHERE scd_start_date <= make_date(year, 12, 31) AND make_date(year, 12, 31) < scd_end_date
GROUP BY ALL
