-- uses: current_claims
SELECT peril_type, claim_count, missing_lags, negative_lags, list_avg(lags) AS avg_days,
       lags[(len(lags) + 1) // 2] AS median_days, lags[(9 * len(lags) + 9) // 10] AS p90_days
FROM (
    SELECT peril_type, count(*) AS claim_count, count(*) - count(fnol_lag_days) AS missing_lags,
           count(*) FILTER (fnol_lag_days < 0) AS negative_lags,
           list_sort(list(fnol_lag_days) FILTER (fnol_lag_days >= 0)) AS lags
    FROM current_claims
    GROUP BY peril_type
)
