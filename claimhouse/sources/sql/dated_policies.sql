-- The policy rows that count: those with a key and an edit date, each once and cleansed.
-- uses: typed_policies
SELECT DISTINCT * REPLACE (CASE WHEN trim(cancellation_reason, ' ') <> '' THEN cancellation_reason END
                           AS cancellation_reason)
FROM typed_policies
WHERE trim(policy_id, ' ') <> '' AND modified_date IS NOT NULL
