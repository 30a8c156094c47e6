SELECT policy_type, count(*) AS policy_count,
       sum(annual_premium)::DECIMAL(28, 2) AS total_annual_premium,
       sum(paid)::DECIMAL(28, 2) AS total_settlement_paid,
       sum(paid) / nullif(total_annual_premium, 0) AS loss_ratio
FROM (SELECT policy_type, annual_premium, ifnull(total_settlement_paid, 0) AS paid
      FROM raw_policies LEFT JOIN ${policy_claim_totals} AS losses USING (policy_id))
GROUP BY policy_type
ORDER BY loss_ratio DESC NULLS LAST, policy_type NULLS FIRST
