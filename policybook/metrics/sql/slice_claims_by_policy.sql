SELECT policy_type, state_code, avg(days_to_settlement) AS average_time_to_claim_settlement
FROM ${fct_claims} AS claims LEFT JOIN ${fct_policy_summary} AS summary USING (policy_id)
WHERE is_settled_claim
GROUP BY ALL
