SELECT *, count(*) AS occurrences
FROM (
    SELECT 'raw_customers', 'customer_id', customer_id::VARCHAR FROM raw_customers
    UNION ALL SELECT 'raw_policies', 'policy_id', policy_id::VARCHAR FROM raw_policies
    UNION ALL SELECT 'raw_policies', 'policy_number', policy_number FROM raw_policies
    UNION ALL SELECT 'raw_claims', 'claim_id', claim_id::VARCHAR FROM raw_claims
    UNION ALL SELECT 'raw_claims', 'claim_number', claim_number FROM raw_claims
    UNION ALL
    SELECT 'raw_transactions', 'transaction_id', transaction_id::VARCHAR FROM raw_transactions
) AS keys(table_name, column_name, key_value)
WHERE key_value IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
