-- The last landed row of each claim for each day on which it was edited.
-- uses: dated_claims
SELECT * FROM dated_claims QUALIFY landed_at = max(landed_at) OVER (PARTITION BY claim_id, modified_date)
