-- Each entity's Gold table and its number of columns.
FROM (VALUES ('coverage', 'dim_coverage', 11), ('agent', 'dim_agent', 15), ('customer', 'dim_customer', 21),
             ('policy', 'dim_policy', 23), ('claims', 'fact_claims', 25)) names(entity, gold_name, column_count)
