-- uses: loss_triangle
WITH factors AS (
    SELECT a.development_year, coalesce(sum(b.settled_total)::DOUBLE / nullif(sum(a.settled_total), 0)::DOUBLE, 1) AS f
    FROM loss_triangle a
    JOIN loss_triangle b ON a.loss_year = b.loss_year AND a.development_year + 1 = b.development_year
    GROUP BY ALL
)
SELECT *, settled_to_date::DOUBLE * factor_to_ultimate AS ultimate
FROM (
    SELECT loss_year, development_year, settled_total AS settled_to_date,
           (SELECT coalesce(product(f), 1) FROM factors WHERE factors.development_year >= t.development_year)
               AS factor_to_ultimate
    FROM loss_triangle t
    QUALIFY development_year = max(development_year) OVER (PARTITION BY loss_year)
)
