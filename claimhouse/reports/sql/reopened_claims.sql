-- uses: current_claims, daily_claims
WITH steps AS (
    SELECT a.claim_id, b.modified_date AS closed_on, a.modified_date AS reopened_on, b.settlement_amount AS at_close,
           a.claim_status AS status, b.claim_status AS status_before
    FROM daily_claims a ASOF JOIN daily_claims b ON a.claim_id = b.claim_id AND a.modified_date > b.modified_date
)
SELECT claim_id, (row_number() OVER (PARTITION BY claim_id ORDER BY reopened_on))::INT AS reopen_no, closed_on,
       reopened_on, (reopened_on - closed_on)::INT AS days_closed, at_close AS settlement_at_close,
       settlement_amount AS settlement_latest
FROM steps JOIN current_claims USING (claim_id)
WHERE status IN ('Open', 'Under Review', 'Reopened') AND status_before IN ('Closed', 'Denied')
