-- uses: stored_marks
SELECT nullif(COLUMNS('.*')::VARCHAR, '') AS "\0", 'claims_20260131220000' AS batch_name
FROM source_claims
WHERE source_claims.modified_date::TIMESTAMP > (SELECT mark FROM stored_marks WHERE table_name = 'claims')
