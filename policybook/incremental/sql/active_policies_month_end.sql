WITH states AS (
    SELECT *
    FROM (SELECT last_day(DATE '2025-06-01' + to_months(n::INTEGER)) AS month_end
          FROM range(13) AS months(n))
    JOIN policy_updates ON changed_at::DATE <= month_end
    QUALIFY row_number() OVER (
        PARTITION BY month_end, policy_id ORDER BY changed_at DESC, update_id DESC) = 1
)
SELECT month_end, policy_type, count(*) AS active_policies,
       ifnull(sum(annual_premium), 0)::DECIMAL(28, 2) AS active_premium
FROM states
WHERE change_type <> 'delete' AND policy_status = 'Active'
GROUP BY ALL
