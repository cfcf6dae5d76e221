-- uses: daily_claims
WITH stated AS (
    SELECT h.* REPLACE (CASE WHEN no_reserve THEN 0 ELSE reserve_amount END AS reserve_amount)
    FROM daily_claims h
    JOIN (
        SELECT DISTINCT claim_id, landed_at, coalesce(trim(reserve_amount, ' '), '') = '' AS no_reserve
        FROM bronze_claims
    ) USING (claim_id, landed_at)
), balances AS (
    SELECT *, coalesce(last_value(settlement_amount IGNORE NULLS) OVER claim, 0)::DECIMAL(15, 2) AS paid_balance,
           coalesce(last_value(reserve_amount IGNORE NULLS) OVER claim, 0)::DECIMAL(15, 2) AS reserve_balance
    FROM stated WINDOW claim AS (PARTITION BY claim_id ORDER BY modified_date)
), movements AS (
    SELECT *, (paid_balance - lag(paid_balance, 1, 0) OVER claim)::DECIMAL(25, 2) AS paid_change,
           (reserve_balance - lag(reserve_balance, 1, 0) OVER claim)::DECIMAL(25, 2) AS reserve_change
    FROM balances WINDOW claim AS (PARTITION BY claim_id ORDER BY modified_date)
)
SELECT claim_id, row_number() OVER (PARTITION BY claim_id ORDER BY modified_date)::INT AS transaction_no,
       modified_date AS transaction_date, policy_id, loss_date, claim_status, paid_change, reserve_change,
       (paid_change + reserve_change)::DECIMAL(25, 2) AS incurred_change, paid_balance, reserve_balance
FROM movements
WHERE paid_change <> 0 OR reserve_change <> 0
