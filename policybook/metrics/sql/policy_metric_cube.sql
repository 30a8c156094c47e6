SELECT grouping(policy_type, state_code, customer_segment, age_band)::INTEGER AS rolled_up,
       policy_type, state_code, customer_segment, age_band,
       count(policy_id) AS policy_count,
       count(policy_id) FILTER (is_active_policy) AS active_policies,
       sum(annual_premium_amount)::DECIMAL(28, 2) AS total_annual_premium,
       sum(total_settlement_paid)::DECIMAL(28, 2) AS total_settlement_amount,
       total_settlement_amount / nullif(total_annual_premium, 0) AS loss_ratio
FROM ${fct_policy_summary}
GROUP BY CUBE (policy_type, state_code, customer_segment, age_band)
HAVING count(*) > 0
