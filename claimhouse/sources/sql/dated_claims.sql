-- The claim rows that count: those with a key and an edit date, each once.
-- uses: typed_claims
SELECT DISTINCT * FROM typed_claims WHERE trim(claim_id, ' ') <> '' AND modified_date IS NOT NULL
