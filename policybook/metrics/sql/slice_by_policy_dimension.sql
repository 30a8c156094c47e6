SELECT policy_type, policy_status, count(policy_id) AS policy_count,
       sum(annual_premium_amount)::DECIMAL(28, 2) AS total_annual_premium,
       sum(total_settlement_paid)::DECIMAL(28, 2) AS total_settlement_amount,
       total_settlement_amount / nullif(total_annual_premium, 0) AS loss_ratio
FROM ${fct_policy_summary}
GROUP BY policy_type, policy_status
