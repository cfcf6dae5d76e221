-- Every landed policy row, typed, with its text as it came.
SELECT policy_id, policy_number, customer_id, agent_id, coverage_id, line_of_business, policy_status, effective_date,
       expiration_date, policy_term_months, annual_premium, monthly_premium, deductible, coverage_limit, payment_plan,
       cancellation_date, cancellation_reason, underwriting_score, risk_state, created_date, modified_date, landed_at
FROM (
    SELECT COLUMNS('_id$'), policy_number, line_of_business, policy_status, payment_plan, cancellation_reason,
           risk_state, landed_at,
           try_cast(regexp_extract(COLUMNS('.*_date$'), '^ *(\d{4}-\d\d-\d\d) *$', 1) AS DATE) AS "\0",
           try_cast(regexp_extract(COLUMNS('.*_premium|deductible|coverage_limit'), '^ *([+-]?\d+(\.\d+)?) *$', 1)
                    AS DECIMAL(15, 2)) AS "\0",
           try_cast(regexp_extract(policy_term_months, '^ *([+-]?\d+) *$', 1) AS INT) AS policy_term_months,
           try_cast(regexp_extract(underwriting_score, '^ *([+-]?\d+)(\.\d+)? *$', 1) AS INT) AS underwriting_score
    FROM bronze_policy
)
