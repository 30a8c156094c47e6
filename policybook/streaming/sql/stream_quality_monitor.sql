WITH checked AS (
    SELECT changed_at::DATE AS change_day,
           policy_id IS NULL OR claim_number IS NULL OR claim_status IS NULL OR claim_date IS NULL
               AS is_missing,
           policy_id IS NOT NULL AND NOT EXISTS (
               SELECT 1 FROM raw_policies AS p WHERE p.policy_id = u.policy_id) AS is_unknown,
           claim_amount < 0 OR settlement_amount < 0 OR settlement_date < claim_date AS is_broken
    FROM (SELECT DISTINCT * FROM claim_updates WHERE change_type <> 'delete') AS u
)
SELECT change_day, count(*) AS updates, count(*) FILTER (is_missing) AS missing_values,
       count(*) FILTER (is_unknown) AS unknown_policies,
       count(*) FILTER (is_broken) AS broken_rules,
       count(*) FILTER (is_missing OR is_unknown OR is_broken) AS bad_updates,
       50 * bad_updates > updates AS alert
FROM checked
GROUP BY change_day
