-- Status and fraud flag are both tracked, so every alert opens a version.
-- uses: claim_versions_by_landing
SELECT claim_id, landed_at, name AS alert, claim_status, reserve_amount
FROM (UNPIVOT (
    SELECT claim_id, seen_at AS landed_at, claim_status, reserve_amount,
           lag(claim_status) OVER w IN ('Closed', 'Denied') AND claim_status IN ('Open', 'Under Review', 'Reopened')
               AS reopened,
           fraud_flag = 'Y' AND lag(fraud_flag) OVER w IS DISTINCT FROM 'Y' AS fraud
    FROM claim_versions_by_landing
    WINDOW w AS (PARTITION BY claim_id ORDER BY version_no)
) ON reopened, fraud)
WHERE value
