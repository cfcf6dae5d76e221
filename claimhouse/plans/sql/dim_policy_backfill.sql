-- uses: dated_policies
WITH states AS (
    SELECT s.*, (s.annual_premium, s.policy_status, s.coverage_limit) AS tracked, l.landed_at AS seen_at
    FROM dated_policies l JOIN dated_policies s ON s.policy_id = l.policy_id AND s.landed_at <= l.landed_at
    QUALIFY row_number()
        OVER (PARTITION BY l.policy_id, l.landed_at ORDER BY s.modified_date DESC, s.landed_at DESC) = 1
),
openings AS (
    FROM states QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY policy_id ORDER BY seen_at)
)
SELECT * EXCLUDE (created_date, modified_date, landed_at, tracked, seen_at), (row_number() OVER w)::INT AS version_no,
       seen_at::DATE AS scd_start_date, lead(seen_at::DATE, 1, DATE '9999-12-31') OVER w AS scd_end_date,
       (lead(seen_at) OVER w IS NULL)::INT AS is_current
FROM openings
WINDOW w AS (PARTITION BY policy_id ORDER BY seen_at)
