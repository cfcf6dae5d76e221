-- uses: current_agents
SELECT COLUMNS('^agen'), license_number, line_of_business, is_active, hire_date, termination_date,
       DATE '2025-12-31' AS gold_load_date
FROM current_agents
