SELECT customer_segment, age_band, count(policy_id) AS policy_count,
       sum(annual_premium_amount)::DECIMAL(28, 2) AS total_annual_premium
FROM ${fct_policy_summary}
GROUP BY ALL
