-- uses: current_claims
WITH aged AS (
    SELECT peril_type, close_date IS NOT NULL AS closed, coalesce(close_date, DATE '2025-12-31') - loss_date AS age
    FROM current_claims WHERE age >= 0
),
steps AS (
    SELECT peril_type, age, 1 - closures / (
        SELECT count(*) FROM aged a WHERE a.peril_type IS NOT DISTINCT FROM c.peril_type AND a.age >= c.age
    ) AS survival
    FROM (SELECT peril_type, age, count(*) AS closures FROM aged WHERE closed GROUP BY ALL) c
)
SELECT *, (
    SELECT coalesce(product(survival), 1) FROM steps s
    WHERE s.peril_type IS NOT DISTINCT FROM g.peril_type AND s.age <= g.age_days
) AS open_share
FROM (
    SELECT peril_type, age_days, count(*) FILTER (age >= age_days) AS at_risk,
           count(*) FILTER (closed AND age <= age_days) AS closed_claims
    FROM (SELECT *, unnest([30, 90, 180, 365, 730]) AS age_days FROM aged)
    GROUP BY ALL
) g
