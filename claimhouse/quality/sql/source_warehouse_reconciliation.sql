-- uses: current_claims, current_policies
WITH typed_source AS (
    SELECT claim_id, claim_status, fraud_flag, modified_date,
           try_cast(regexp_extract(COLUMNS('.*_amount$'), '^ *([+-]?\d+(\.\d+)?) *$', 1) AS DECIMAL(15, 2)) AS "\0"
    FROM source_claims
),
compared(table_name, record_id, source_modified, warehouse_modified, differs) AS (
    SELECT 'policy', policy_id, s.modified_date, w.modified_date,
           s.annual_premium IS DISTINCT FROM w.annual_premium OR s.coverage_limit IS DISTINCT FROM w.coverage_limit
           OR nullif(s.policy_status, '') IS DISTINCT FROM nullif(w.policy_status, '')
    FROM source_policy s LEFT JOIN current_policies w USING (policy_id)
    UNION ALL
    SELECT 'claims', claim_id, s.modified_date, w.modified_date,
           nullif(s.claim_status, '') IS DISTINCT FROM nullif(w.claim_status, '')
           OR coalesce(s.reserve_amount, 0) <> coalesce(w.reserve_amount, 0)
           OR coalesce(s.settlement_amount, 0) <> coalesce(w.settlement_amount, 0)
           OR coalesce(nullif(s.fraud_flag, ''), 'N') <> coalesce(nullif(w.fraud_flag, ''), 'N')
    FROM typed_source s LEFT JOIN current_claims w USING (claim_id)
)
SELECT table_name, record_id,
       CASE WHEN warehouse_modified IS NULL THEN 'missing' WHEN source_modified > warehouse_modified THEN 'stale'
            WHEN differs THEN 'differs' END AS verdict,
       source_modified, warehouse_modified
FROM compared
WHERE verdict IS NOT NULL
