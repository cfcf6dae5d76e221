-- The dates of the three loads.
SELECT unnest([DATE '2023-12-31', DATE '2024-12-31', DATE '2025-12-31']) AS run_date
