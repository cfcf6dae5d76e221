-- The stops must leave no trace, so this totals the fact of three uninterrupted loads.
-- uses: claim_versions_by_run
SELECT scd_start_date, scd_end_date, count(*) AS version_count, count(DISTINCT claim_id) AS claim_count,
       coalesce(sum(reserve_amount), 0)::DECIMAL(25, 2) AS reserve_total,
       coalesce(sum(settlement_amount), 0)::DECIMAL(25, 2) AS settlement_total
FROM claim_versions_by_run
GROUP BY ALL
