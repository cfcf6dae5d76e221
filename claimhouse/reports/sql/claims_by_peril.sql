-- uses: current_claims
SELECT peril_type, count(*) AS claim_count FROM current_claims GROUP BY ALL
