-- uses: current_policies
SELECT policy_status, count(*) AS policy_count FROM current_policies GROUP BY ALL
