SELECT state_code, count(policy_id) AS active_policies
FROM ${fct_policy_summary}
WHERE is_active_policy
GROUP BY ALL
