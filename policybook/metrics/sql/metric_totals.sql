SELECT policy_count, active_policies, claim_count, settled_claims, total_annual_premium,
       total_settlement_amount, average_time_to_claim_settlement,
       total_settlement_amount / nullif(total_annual_premium, 0) AS loss_ratio
FROM (SELECT count(policy_id) AS policy_count,
             count(policy_id) FILTER (is_active_policy) AS active_policies,
             sum(annual_premium_amount)::DECIMAL(28, 2) AS total_annual_premium,
             sum(total_settlement_paid)::DECIMAL(28, 2) AS total_settlement_amount
      FROM ${fct_policy_summary})
POSITIONAL JOIN
     (SELECT count(claim_id) AS claim_count,
             sum(is_settled_claim::INTEGER)::BIGINT AS settled_claims,
             avg(days_to_settlement) FILTER (is_settled_claim) AS average_time_to_claim_settlement
      FROM ${fct_claims})
