SELECT * EXCLUDE (loaded_at) FROM raw_policies ANTI JOIN policy_updates USING (policy_id)
UNION ALL BY NAME
SELECT * EXCLUDE (changed_at, change_type)
FROM policy_updates
QUALIFY row_number() OVER (PARTITION BY policy_id ORDER BY changed_at DESC, update_id DESC) = 1
        AND change_type <> 'delete'
