WITH cells AS (
    FROM (SELECT 'raw_customers' AS table_name, COLUMNS(*)::VARCHAR FROM raw_customers
          UNION ALL BY NAME
          SELECT 'raw_policies' AS table_name, COLUMNS(*)::VARCHAR FROM raw_policies
          UNION ALL BY NAME
          SELECT 'raw_claims' AS table_name, COLUMNS(*)::VARCHAR FROM raw_claims
          UNION ALL BY NAME
          SELECT 'raw_transactions' AS table_name, COLUMNS(*)::VARCHAR FROM raw_transactions)
    UNPIVOT INCLUDE NULLS (value FOR target IN (COLUMNS('_id$|_number$|customer_name')))
), declared(table_name, check_name, targets, parent) AS (
    VALUES ('raw_customers', 'not_null', ['customer_id', 'customer_name'], NULL),
           ('raw_customers', 'unique', ['customer_id'], NULL),
           ('raw_policies', 'not_null', ['policy_id', 'customer_id', 'policy_number'], NULL),
           ('raw_policies', 'unique', ['policy_id', 'policy_number'], NULL),
           ('raw_policies', 'relationships', ['customer_id'], 'raw_customers'),
           ('raw_claims', 'not_null', ['claim_id', 'policy_id', 'claim_number'], NULL),
           ('raw_claims', 'unique', ['claim_id', 'claim_number'], NULL),
           ('raw_claims', 'relationships', ['policy_id'], 'raw_policies'),
           ('raw_transactions', 'not_null', ['transaction_id', 'policy_id'], NULL),
           ('raw_transactions', 'unique', ['transaction_id'], NULL),
           ('raw_transactions', 'relationships', ['policy_id'], 'raw_policies')
)
SELECT 'raw' AS layer, *, failures = 0 AS passed FROM ${check_outcomes}
