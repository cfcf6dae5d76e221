-- uses: feed_rows, current_agents, current_customers, current_policies, current_claims
WITH reloaded(table_name, n, mark, amount) AS (
    SELECT 'coverage', count(*), NULL, coalesce(sum(max_limit), 0) FROM coverages
    UNION ALL SELECT 'agent', count(*), NULL, coalesce(sum(ytd_premium_written), 0) FROM current_agents
    UNION ALL SELECT 'customer', count(*), coalesce(max(modified_date), DATE '1900-01-01'), NULL
    FROM current_customers WHERE modified_date > DATE '1900-01-01'
    UNION ALL SELECT 'policy', count(*), coalesce(max(modified_date), DATE '1900-01-01'),
                     coalesce(sum(annual_premium), 0)
    FROM current_policies WHERE modified_date > DATE '1900-01-01'
    UNION ALL
    SELECT 'claims', count(*), coalesce(max(modified_date), DATE '1900-01-01'), coalesce(sum(settlement_amount), 0)
    FROM current_claims WHERE modified_date > DATE '1900-01-01'
)
SELECT table_name,
       CASE WHEN r.mark IS NULL THEN n ELSE (
           SELECT count(DISTINCT id) FROM feed_rows f
           WHERE f.table_name = r.table_name AND trim(id, ' ') <> '' AND modified_date > DATE '1900-01-01'
             AND landed_at < DATE '2025-01-01'
       ) END AS rows_before,
       0::BIGINT AS rows_after_reset, n AS rows_reloaded, r.mark::TIMESTAMP AS mark,
       amount::DECIMAL(25, 2) AS amount_total
FROM reloaded r
