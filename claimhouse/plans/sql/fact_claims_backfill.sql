-- uses: claim_versions_by_landing, dated_policies
SELECT claim_id, claim_number, v.policy_id, customer_id, agent_id, coverage_id, peril_type, claim_status,
       reserve_amount, settlement_amount, loss_date, fnol_date, reported_date, close_date, adjuster_id,
       subrogation_flag, fraud_flag, cat_event_name, litigation_flag, fnol_lag_days, is_orphaned_claim, version_no,
       scd_start_date, scd_end_date, is_current
FROM claim_versions_by_landing v LEFT JOIN dated_policies p ON p.policy_id = v.policy_id AND p.landed_at <= seen_at
QUALIFY row_number() OVER (PARTITION BY claim_id, version_no ORDER BY p.modified_date DESC, p.landed_at DESC) = 1
