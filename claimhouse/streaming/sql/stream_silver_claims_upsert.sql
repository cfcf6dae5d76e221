-- uses: current_claims
SELECT * FROM current_claims
