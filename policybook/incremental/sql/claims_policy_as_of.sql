SELECT claim_id, c.policy_id, claim_date, update_id, policy_status, coverage_amount,
       if(update_id IS NULL, NULL,
          change_type <> 'delete' AND policy_status IS NOT DISTINCT FROM 'Active') AS was_active
FROM (SELECT *, row_number() OVER () AS claim_row FROM raw_claims) AS c
LEFT JOIN policy_updates AS u ON u.policy_id = c.policy_id AND changed_at::DATE <= claim_date
QUALIFY row_number() OVER (PARTITION BY claim_row ORDER BY changed_at DESC, update_id DESC) = 1
