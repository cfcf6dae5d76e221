-- uses: current_agents
SELECT *, DATE '2025-12-31' AS silver_load_date FROM current_agents
