-- uses: current_policies, current_agents
SELECT policy_id, name AS rule, agent_id, coverage_id
FROM (UNPIVOT (
    SELECT policy_id, agent_id, coverage_id,
           coverage_limit < min_limit OR coverage_limit > max_limit AS limit_out_of_range,
           deductible < min_deductible OR deductible > max_deductible AS deductible_out_of_range,
           p.effective_date > termination_date AS agent_terminated,
           trim(risk_state, ' ') <> '' AND trim(licensed_states, ' ') <> '' AND NOT list_contains(
               [upper(trim(state, ' ')) FOR state IN string_split(licensed_states, ',')], upper(trim(risk_state, ' '))
           ) AS agent_unlicensed
    FROM current_policies p LEFT JOIN current_agents USING (agent_id) LEFT JOIN coverages USING (coverage_id)
) ON COLUMNS(* EXCLUDE (policy_id, agent_id, coverage_id)))
WHERE value
