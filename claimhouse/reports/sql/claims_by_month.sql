-- uses: current_claims
SELECT date_trunc('month', loss_date)::DATE AS loss_month, count(*) AS claim_count FROM current_claims GROUP BY ALL
