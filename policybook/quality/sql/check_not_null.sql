SELECT table_name, column_name, row_id, loaded_at
FROM (
    SELECT 'raw_customers' AS table_name, customer_id AS row_id, loaded_at,
           COLUMNS(['customer_id', 'customer_name']) IS NULL
    FROM raw_customers
    UNION ALL BY NAME
    SELECT 'raw_policies' AS table_name, policy_id AS row_id, loaded_at,
           COLUMNS(['policy_id', 'customer_id', 'policy_number', 'policy_type', 'policy_status'])
               IS NULL
    FROM raw_policies
    UNION ALL BY NAME
    SELECT 'raw_claims' AS table_name, claim_id AS row_id, loaded_at,
           COLUMNS(['claim_id', 'policy_id', 'claim_number', 'claim_status', 'claim_date']) IS NULL
    FROM raw_claims
    UNION ALL BY NAME
    SELECT 'raw_transactions' AS table_name, transaction_id AS row_id, loaded_at,
           COLUMNS(['transaction_id', 'policy_id', 'transaction_type', 'transaction_status',
                    'transaction_date']) IS NULL
    FROM raw_transactions
) UNPIVOT (is_missing FOR column_name IN (COLUMNS(* EXCLUDE (table_name, row_id, loaded_at))))
WHERE is_missing
