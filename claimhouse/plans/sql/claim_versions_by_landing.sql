-- The claim versions that a load after every landing would open, without dimension keys.
-- uses: dated_claims
WITH states AS (
    SELECT s.*, l.landed_at AS seen_at,
           (s.claim_status, coalesce(s.reserve_amount, 0), coalesce(s.settlement_amount, 0),
            coalesce(s.fraud_flag, 'N'))
               AS tracked
    FROM dated_claims l JOIN dated_claims s ON s.claim_id = l.claim_id AND s.landed_at <= l.landed_at
    QUALIFY row_number() OVER (PARTITION BY l.claim_id, l.landed_at ORDER BY s.modified_date DESC, s.landed_at DESC) = 1
),
openings AS (
    FROM states QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY claim_id ORDER BY seen_at)
)
SELECT *, (row_number() OVER w)::INT AS version_no, seen_at::DATE AS scd_start_date,
       lead(seen_at::DATE, 1, DATE '9999-12-31') OVER w AS scd_end_date,
       (lead(seen_at) OVER w IS NULL)::INT AS is_current
FROM openings
WINDOW w AS (PARTITION BY claim_id ORDER BY seen_at)
