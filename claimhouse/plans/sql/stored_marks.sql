-- The mark of each load, or the start of time for one that has none.
SELECT table_name, coalesce(last_load_date, TIMESTAMP '1900-01-01') AS mark
FROM (VALUES ('policy'), ('claims'), ('silver_customer'), ('silver_policy'), ('silver_claims')) names(table_name)
LEFT JOIN load_marks USING (table_name)
