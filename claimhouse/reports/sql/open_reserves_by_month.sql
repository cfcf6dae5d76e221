-- uses: daily_claims
WITH months AS (SELECT last_day(unnest(range(DATE '2021-01-01', DATE '2026-01-01', INTERVAL 1 MONTH))) AS month_end),
standing AS (
    SELECT * FROM months LEFT JOIN daily_claims ON modified_date <= month_end
    QUALIFY row_number() OVER (PARTITION BY month_end, claim_id ORDER BY modified_date DESC) = 1
)
SELECT month_end, count(claim_id) AS known_claims,
       count(*) FILTER (claim_status IN ('Open', 'Under Review', 'Reopened')) AS unresolved_claims,
       coalesce(sum(reserve_amount) FILTER (claim_status IN ('Open', 'Under Review', 'Reopened')), 0)::DECIMAL(25, 2)
           AS reserve_total,
       coalesce(sum(settlement_amount), 0)::DECIMAL(25, 2) AS settled_total
FROM standing
GROUP BY month_end
