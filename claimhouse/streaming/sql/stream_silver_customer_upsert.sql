-- uses: current_customers
SELECT * EXCLUDE (landed_at) FROM current_customers
