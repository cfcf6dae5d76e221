SELECT nullif(COLUMNS('.*')::VARCHAR, '') AS "\0"
FROM (
    SELECT * REPLACE (CASE is_active WHEN true THEN 'True' WHEN false THEN 'False' END AS is_active) FROM source_agent
)
