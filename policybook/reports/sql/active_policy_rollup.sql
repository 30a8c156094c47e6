WITH active AS (SELECT policy_type AS line FROM raw_policies WHERE policy_status = 'Active')
SELECT ifnull(line, 'ALL') AS policy_type, count(*) AS active_policy_count FROM active GROUP BY line
UNION ALL
SELECT 'ALL', count(*) FROM active
ORDER BY 1
