WITH cells AS (
    FROM (SELECT 'stg_customers' AS table_name, COLUMNS(*)::VARCHAR FROM raw_customers
          UNION ALL BY NAME
          SELECT 'stg_policies' AS table_name, COLUMNS(*)::VARCHAR FROM raw_policies
          UNION ALL BY NAME
          SELECT 'stg_claims' AS table_name, COLUMNS(*)::VARCHAR FROM raw_claims
          UNION ALL BY NAME
          SELECT 'stg_transactions' AS table_name, COLUMNS(*)::VARCHAR FROM raw_transactions)
    UNPIVOT INCLUDE NULLS (
        value FOR target IN (COLUMNS('_(id|number|type|status)$|customer_name')))
), declared(table_name, check_name, targets, parent) AS (
    VALUES ('stg_customers', 'not_null', ['customer_id', 'customer_name'], NULL),
           ('stg_customers', 'unique', ['customer_id'], NULL),
           ('stg_policies', 'not_null',
            ['policy_id', 'customer_id', 'policy_number', 'policy_type', 'policy_status'], NULL),
           ('stg_policies', 'unique', ['policy_id', 'policy_number'], NULL),
           ('stg_policies', 'relationships', ['customer_id'], 'stg_customers'),
           ('stg_claims', 'not_null',
            ['claim_id', 'policy_id', 'claim_number', 'claim_status'], NULL),
           ('stg_claims', 'unique', ['claim_id', 'claim_number'], NULL),
           ('stg_claims', 'relationships', ['policy_id'], 'stg_policies'),
           ('stg_transactions', 'not_null',
            ['transaction_id', 'policy_id', 'transaction_type', 'transaction_status'], NULL),
           ('stg_transactions', 'unique', ['transaction_id'], NULL),
           ('stg_transactions', 'relationships', ['policy_id'], 'stg_policies')
)
SELECT 'staging' AS layer, *, failures = 0 AS passed FROM ${check_outcomes}
