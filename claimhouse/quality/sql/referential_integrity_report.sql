-- uses: current_claims, current_policies, current_customers, current_agents
WITH children(link, id, found) AS (
    SELECT 'claim_policy', policy_id, policy_id IN (SELECT policy_id FROM current_policies) FROM current_claims
    UNION ALL
    SELECT 'policy_customer', customer_id, customer_id IN (SELECT customer_id FROM current_customers)
    FROM current_policies
    UNION ALL
    SELECT 'policy_agent', agent_id, agent_id IN (SELECT agent_id FROM current_agents) FROM current_policies
    UNION ALL
    SELECT 'policy_coverage', coverage_id, coverage_id IN (SELECT coverage_id FROM coverages) FROM current_policies
)
SELECT links.link, count(children.link) AS child_rows,
       count(children.link) FILTER (coalesce(trim(id, ' '), '') = '') AS blank_refs,
       count(*) FILTER (trim(id, ' ') <> '' AND NOT found) AS dangling_refs,
       count(DISTINCT id) FILTER (trim(id, ' ') <> '' AND NOT found) AS dangling_keys
FROM (VALUES ('claim_policy'), ('policy_customer'), ('policy_agent'), ('policy_coverage')) links(link)
LEFT JOIN children ON children.link = links.link
GROUP BY ALL
