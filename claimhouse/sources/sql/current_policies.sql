-- The latest row of each policy.
-- uses: dated_policies
SELECT * FROM dated_policies
QUALIFY row_number() OVER (PARTITION BY policy_id ORDER BY modified_date DESC, landed_at DESC) = 1
