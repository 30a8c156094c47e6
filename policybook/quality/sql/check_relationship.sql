SELECT *
FROM (
    SELECT 'raw_policies', 'customer_id', policy_id, customer_id
    FROM raw_policies ANTI JOIN raw_customers USING (customer_id)
    UNION ALL
    SELECT 'raw_claims', 'policy_id', claim_id, policy_id
    FROM raw_claims ANTI JOIN raw_policies USING (policy_id)
    UNION ALL
    SELECT 'raw_transactions', 'policy_id', transaction_id, policy_id
    FROM raw_transactions ANTI JOIN raw_policies USING (policy_id)
) AS orphans(table_name, column_name, row_id, missing_key)
WHERE missing_key IS NOT NULL
