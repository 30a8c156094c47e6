SELECT DISTINCT customer_id, policy_count, total_annual_premium, claim_count, total_settlement_paid
FROM ${customer_360}
WHERE customer_id IS NOT NULL
