-- uses: current_claims
SELECT claim_status, count(*) AS claim_count FROM current_claims GROUP BY ALL
