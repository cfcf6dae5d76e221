-- The latest row of each claim.
-- uses: dated_claims
SELECT * FROM dated_claims
QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY modified_date DESC, landed_at DESC) = 1
