SELECT policy_type, age_band, state_code, sum(annual_premium_amount) AS premium,
       greatest(sum(total_settlement_paid), 0) AS paid
FROM ${fct_policy_summary}
WHERE annual_premium_amount > 0
GROUP BY ALL
