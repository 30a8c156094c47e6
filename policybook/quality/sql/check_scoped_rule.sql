SELECT 'fct_claims' AS table_name, claim_id AS row_id, policy_id, claim_date, settlement_date
FROM ${fct_claims} WHERE settlement_date < claim_date
UNION ALL BY NAME
SELECT 'fct_transactions' AS table_name, transaction_id AS row_id, policy_id, transaction_amount
FROM ${fct_transactions} WHERE transaction_type = 'Premium Payment' AND transaction_amount < 0
