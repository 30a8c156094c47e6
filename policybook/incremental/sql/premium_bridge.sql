WITH busy_months AS (
    SELECT month, row_number() OVER (ORDER BY month) AS step
    FROM (SELECT DISTINCT date_trunc('month', changed_at)::DATE AS month FROM policy_updates)
), in_force AS (
    SELECT month, step, policy_id, policy_type, ifnull(annual_premium, 0) AS premium
    FROM busy_months JOIN policy_updates ON changed_at::DATE <= last_day(month)
    QUALIFY row_number() OVER (
                PARTITION BY month, policy_id ORDER BY changed_at DESC, update_id DESC) = 1
            AND change_type <> 'delete' AND policy_status = 'Active'
), compared AS (
    SELECT busy_months.month, policy_type, policy_id,
           max(premium) FILTER (in_force.step = busy_months.step - 1) AS opening,
           max(premium) FILTER (in_force.step = busy_months.step) AS closing
    FROM busy_months JOIN in_force ON in_force.step <= busy_months.step
    GROUP BY ALL
)
SELECT last_day(month) AS month_end, policy_type,
       ifnull(sum(COLUMNS('_premium$')), 0)::DECIMAL(28, 2)
FROM (SELECT month, policy_type, opening AS opening_premium,
             if(opening IS NULL, closing, 0) AS gained_premium,
             closing - opening AS repriced_premium,
             if(closing IS NULL, opening, 0) AS lost_premium, closing AS closing_premium
      FROM compared)
GROUP BY ALL
