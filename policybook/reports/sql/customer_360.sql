WITH activity AS (
    SELECT customer_id, 1 AS policies, is_active_policy, annual_premium_amount, coverage_amount
    FROM ${fct_policies}
    UNION ALL BY NAME
    SELECT customer_id, 1 AS claims, claim_amount, settlement_amount FROM ${fct_claims}
    UNION ALL BY NAME
    SELECT customer_id, 1 AS transactions, transaction_amount FROM ${fct_transactions}
)
SELECT customer_id, customer_name, state_code, customer_segment, age_band,
       count(policies) AS policy_count,
       count(*) FILTER (is_active_policy) AS active_policy_count,
       sum(ifnull(annual_premium_amount, 0))::DECIMAL(28, 2) AS total_annual_premium,
       sum(ifnull(coverage_amount, 0))::DECIMAL(28, 2) AS total_coverage,
       count(claims) AS claim_count,
       sum(ifnull(claim_amount, 0))::DECIMAL(28, 2) AS total_claim_amount,
       sum(ifnull(settlement_amount, 0))::DECIMAL(28, 2) AS total_settlement_paid,
       count(transactions) AS transaction_count,
       sum(ifnull(transaction_amount, 0))::DECIMAL(28, 2) AS total_transaction_amount,
       total_settlement_paid / nullif(total_annual_premium, 0) AS customer_loss_ratio
FROM (SELECT *, row_number() OVER () AS customer_row FROM ${dim_customers})
LEFT JOIN activity USING (customer_id)
GROUP BY customer_row, customer_id, customer_name, state_code, customer_segment, age_band
ORDER BY customer_loss_ratio DESC NULLS LAST, customer_id NULLS FIRST
