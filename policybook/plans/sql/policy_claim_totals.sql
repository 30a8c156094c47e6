SELECT policy_id,
       count(*) AS claim_count,
       count(*) FILTER (is_settled_claim) AS settled_claim_count,
       ifnull(sum(claim_amount), 0)::DECIMAL(28, 2) AS total_claim_amount,
       ifnull(sum(settlement_amount) FILTER (is_settled_claim), 0)::DECIMAL(28, 2)
           AS total_settlement_paid
FROM ${fct_claims}
GROUP BY ALL
