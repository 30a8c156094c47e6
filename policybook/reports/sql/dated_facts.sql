SELECT 'policies' AS fact, policy_start_date AS date_day, annual_premium AS amount FROM raw_policies
UNION ALL SELECT 'claims', claim_date, claim_amount FROM ${fct_claims}
UNION ALL SELECT 'transactions', transaction_date, transaction_amount FROM ${fct_transactions}
