-- Every landed claim row, typed and cleansed.
SELECT claim_id, claim_number, policy_id, loss_date, fnol_date, reported_date, peril_type, loss_description,
       claim_status, reserve_amount, settlement_amount, close_date, adjuster_id, adjuster_notes, subrogation_flag,
       fraud_flag, cat_event_name, litigation_flag, (fnol_date - loss_date)::INT AS fnol_lag_days,
       CASE WHEN policy_id LIKE 'POL9%' THEN 'Y' ELSE 'N' END AS is_orphaned_claim,
       created_date, modified_date, landed_at
FROM (
    SELECT claim_id, claim_number, policy_id, peril_type, loss_description, claim_status, COLUMNS('_flag$'), landed_at,
           try_cast(regexp_extract(COLUMNS('.*_date$'), '^ *(\d{4}-\d\d-\d\d) *$', 1) AS DATE) AS "\0",
           try_cast(regexp_extract(COLUMNS('.*_amount$'), '^ *([+-]?\d+(\.\d+)?) *$', 1) AS DECIMAL(15, 2)) AS "\0",
           nullif(regexp_replace(COLUMNS('adjuster_.*|cat_event_name'), '^ +$', ''), '') AS "\0"
    FROM bronze_claims
)
