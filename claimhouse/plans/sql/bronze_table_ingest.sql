-- uses: stored_marks
WITH source_rows(source, modified_date) AS (
    SELECT 'coverage', modified_date FROM coverages
    UNION ALL SELECT 'agent', modified_date FROM source_agent
    UNION ALL SELECT 'policy', modified_date FROM source_policy
    UNION ALL SELECT 'claims', modified_date FROM source_claims
)
SELECT table_name, CASE WHEN mark IS NULL THEN 'full' ELSE 'incremental' END AS load_type,
       count(source) AS rows_landed, min(modified_date) AS min_modified, max(modified_date) AS max_modified,
       mark AS old_mark, CASE WHEN mark IS NOT NULL THEN coalesce(max_modified::TIMESTAMP, mark) END AS new_mark
FROM (VALUES ('coverage'), ('agent'), ('policy'), ('claims')) names(table_name)
LEFT JOIN stored_marks USING (table_name)
LEFT JOIN source_rows ON source = table_name AND (mark IS NULL OR modified_date::TIMESTAMP > mark)
GROUP BY table_name, mark
