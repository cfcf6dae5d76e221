-- uses: daily_claims
WITH spells AS (
    SELECT claim_id, claim_status, modified_date FROM daily_claims WHERE trim(claim_status, ' ') <> ''
    QUALIFY claim_status IS DISTINCT FROM lag(claim_status) OVER (PARTITION BY claim_id ORDER BY modified_date)
),
moves AS (
    SELECT claim_id, claim_status AS from_status, lead(claim_status) OVER w AS to_status,
           lead(modified_date) OVER w - modified_date AS days
    FROM spells WINDOW w AS (PARTITION BY claim_id ORDER BY modified_date)
)
SELECT from_status, to_status, count(*) AS move_count, count(DISTINCT claim_id) AS claim_count, avg(days) AS avg_days,
       max(days)::INT AS max_days
FROM moves
WHERE to_status IS NOT NULL
GROUP BY ALL
