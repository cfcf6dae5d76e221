-- The first landed row of each claim, dated or not.
-- uses: typed_claims
SELECT * FROM typed_claims WHERE trim(claim_id, ' ') <> ''
QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY landed_at) = 1
