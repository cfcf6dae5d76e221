-- One row for every day that each policy covered, added up by month.
-- uses: current_policies
WITH covered AS (
    SELECT policy_id, line_of_business, annual_premium,
           unnest(range(effective_date, least(expiration_date, cancellation_date, DATE '2026-01-01'), INTERVAL 1 DAY))
               ::DATE AS day
    FROM current_policies
    WHERE expiration_date IS NOT NULL
)
SELECT date_trunc('month', day)::DATE AS month_start, line_of_business, count(DISTINCT policy_id) AS policy_count,
       count(*) FILTER (day = last_day(day)) AS in_force_policies, count(*) AS exposure_days,
       coalesce(sum(annual_premium), 0)::DOUBLE / 365 AS earned_premium
FROM covered
GROUP BY ALL
