SELECT * EXCLUDE (loaded_at) FROM raw_claims ANTI JOIN claim_updates USING (claim_id)
UNION ALL BY NAME
SELECT * EXCLUDE (changed_at, change_type)
FROM claim_updates
QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY changed_at DESC, update_id DESC) = 1
        AND change_type <> 'delete'
