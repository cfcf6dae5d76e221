-- uses: claim_versions_by_landing, current_policies
SELECT claim_id, claim_number, policy_id, customer_id, agent_id, coverage_id, peril_type, claim_status, reserve_amount,
       settlement_amount, loss_date, fnol_date, reported_date, close_date, adjuster_id, subrogation_flag, fraud_flag,
       cat_event_name, litigation_flag, fnol_lag_days, is_orphaned_claim, version_no, scd_start_date, scd_end_date,
       is_current
FROM claim_versions_by_landing LEFT JOIN current_policies USING (policy_id)
