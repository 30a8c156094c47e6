SELECT policy_type, year(policy_start_date)::INTEGER AS start_year,
       sum(annual_premium_amount)::DECIMAL(28, 2) AS written_premium,
       sum(total_net_premium_collected)::DECIMAL(28, 2) AS collected_premium,
       sum(total_settlement_paid)::DECIMAL(28, 2) AS total_settlement_amount,
       total_settlement_amount / nullif(written_premium, 0) AS written_loss_ratio,
       total_settlement_amount / nullif(collected_premium, 0) AS collected_loss_ratio
FROM ${fct_policy_summary}
GROUP BY policy_type, start_year
