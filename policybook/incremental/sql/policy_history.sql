WITH updates AS (
    SELECT *, change_type = 'delete' AS is_delete,
           (customer_id, policy_status, coverage_amount, annual_premium) AS terms
    FROM policy_updates
    QUALIFY row_number() OVER (PARTITION BY policy_id, changed_at ORDER BY update_id DESC) = 1
), events AS (
    SELECT * FROM updates
    WINDOW in_order AS (PARTITION BY policy_id ORDER BY changed_at)
    QUALIFY is_delete OR lag(is_delete, 1, true) OVER in_order
            OR terms IS DISTINCT FROM lag(terms) OVER in_order
)
SELECT policy_id, row_number() OVER (PARTITION BY policy_id ORDER BY changed_at) AS version_number,
       customer_id, policy_status, coverage_amount, annual_premium, changed_at AS valid_from,
       valid_to, valid_to IS NULL AS is_current
FROM (SELECT *, lead(changed_at) OVER (PARTITION BY policy_id ORDER BY changed_at) AS valid_to
      FROM events)
WHERE NOT is_delete
