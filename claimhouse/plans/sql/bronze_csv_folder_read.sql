SELECT nullif(COLUMNS('.*'), '') AS "\0"
FROM (SELECT * EXCLUDE (landed_at), strftime(landed_at, 'claims_%Y%m%d%H%M%S') AS batch_name FROM bronze_claims)
