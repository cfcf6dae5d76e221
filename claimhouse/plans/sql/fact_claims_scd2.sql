-- uses: claim_versions_by_run, silver_policies_by_run
SELECT claim_id, claim_number, policy_id, customer_id, agent_id, coverage_id, peril_type, claim_status, reserve_amount,
       settlement_amount, loss_date, fnol_date, reported_date, close_date, adjuster_id, subrogation_flag, fraud_flag,
       cat_event_name, litigation_flag, fnol_lag_days, is_orphaned_claim, scd_start_date, scd_end_date, is_current,
       run_date AS gold_load_date
FROM claim_versions_by_run LEFT JOIN silver_policies_by_run USING (policy_id, run_date)
