SELECT 'dim_customers' AS table_name, 'age_band' AS column_name, customer_id AS row_id,
       age_band AS found_value
FROM ${dim_customers} WHERE age_band NOT IN ('18-29', '30-44', '45-59', '60+', 'Unknown')
UNION ALL
SELECT 'raw_policies', 'policy_type', policy_id, policy_type
FROM raw_policies WHERE policy_type NOT IN ('Auto', 'Home', 'Life', 'Health')
UNION ALL
SELECT 'raw_policies', 'policy_status', policy_id, policy_status
FROM raw_policies WHERE policy_status NOT IN ('Active', 'Lapsed', 'Cancelled', 'Expired', 'Pending')
UNION ALL
SELECT 'raw_claims', 'claim_status', claim_id, claim_status
FROM raw_claims WHERE claim_status NOT IN ('Open', 'In Review', 'Pending', 'Settled', 'Denied')
UNION ALL
SELECT 'raw_transactions', 'transaction_status', transaction_id, transaction_status
FROM raw_transactions WHERE transaction_status NOT IN ('Completed', 'Pending', 'Failed')
