-- uses: current_policies
SELECT line_of_business, count(*) AS policy_count FROM current_policies GROUP BY ALL
