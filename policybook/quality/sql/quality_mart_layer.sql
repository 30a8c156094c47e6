WITH customers AS ${dim_customers},
     policies AS ${fct_policies},
     claims AS ${fct_claims},
     transactions AS ${fct_transactions},
cells AS (
    FROM (SELECT 'dim_customers' AS table_name, COLUMNS(*)::VARCHAR FROM customers
          UNION ALL BY NAME
          SELECT 'dim_dates' AS table_name, date_day::VARCHAR AS date_day FROM ${dim_dates}
          UNION ALL BY NAME
          SELECT 'fct_policies' AS table_name, COLUMNS(*)::VARCHAR FROM policies
          UNION ALL BY NAME
          SELECT 'fct_claims' AS table_name, COLUMNS(*)::VARCHAR FROM claims
          UNION ALL BY NAME
          SELECT 'fct_transactions' AS table_name, COLUMNS(*)::VARCHAR FROM transactions
          UNION ALL BY NAME
          SELECT 'fct_policy_summary' AS table_name, COLUMNS(*)::VARCHAR FROM ${fct_policy_summary})
    UNPIVOT INCLUDE NULLS (
        value FOR target IN (COLUMNS('^is_|_(id|number|type|status|date|day|band)$')))
), declared(table_name, check_name, targets, parent) AS (
    VALUES ('dim_customers', 'not_null', ['customer_id', 'age_band'], NULL),
           ('dim_customers', 'unique', ['customer_id'], NULL),
           ('dim_dates', 'not_null', ['date_day'], NULL),
           ('dim_dates', 'unique', ['date_day'], NULL),
           ('fct_policies', 'not_null',
            ['policy_id', 'customer_id', 'policy_number', 'policy_type', 'policy_status',
             'is_active_policy'], NULL),
           ('fct_policies', 'unique', ['policy_id', 'policy_number'], NULL),
           ('fct_policies', 'relationships', ['customer_id'], 'dim_customers'),
           ('fct_claims', 'not_null',
            ['claim_id', 'policy_id', 'customer_id', 'claim_number', 'claim_status', 'claim_date',
             'is_settled_claim'], NULL),
           ('fct_claims', 'unique', ['claim_id', 'claim_number'], NULL),
           ('fct_claims', 'relationships', ['policy_id'], 'fct_policies'),
           ('fct_claims', 'relationships', ['customer_id'], 'dim_customers'),
           ('fct_transactions', 'not_null',
            ['transaction_id', 'policy_id', 'customer_id', 'transaction_type',
             'transaction_status', 'transaction_date', 'is_completed_transaction'], NULL),
           ('fct_transactions', 'unique', ['transaction_id'], NULL),
           ('fct_transactions', 'relationships', ['policy_id'], 'fct_policies'),
           ('fct_transactions', 'relationships', ['customer_id'], 'dim_customers'),
           ('fct_policy_summary', 'not_null',
            ['policy_id', 'customer_id', 'policy_number', 'policy_type', 'policy_status',
             'is_active_policy'], NULL),
           ('fct_policy_summary', 'unique', ['policy_id', 'policy_number'], NULL),
           ('fct_policy_summary', 'relationships', ['customer_id'], 'dim_customers')
), outcomes AS (
    FROM ${check_outcomes}
    UNION ALL SELECT 'dim_customers', 'accepted_values', 'age_band', count(*) FROM customers
              WHERE age_band NOT IN ('18-29', '30-44', '45-59', '60+', 'Unknown')
    UNION ALL SELECT 'fct_policies', 'rule', 'coverage_amount', count(*) FROM policies
              WHERE coverage_amount < 0
    UNION ALL SELECT 'fct_policies', 'rule', 'annual_premium_amount', count(*) FROM policies
              WHERE annual_premium_amount < 0
    UNION ALL SELECT 'fct_claims', 'rule', 'claim_amount', count(*) FROM claims
              WHERE claim_amount < 0
    UNION ALL SELECT 'fct_claims', 'rule', 'settlement_amount', count(*) FROM claims
              WHERE settlement_amount < 0
    UNION ALL SELECT 'fct_claims', 'rule', 'settlement_date', count(*) FROM claims
              WHERE settlement_date < claim_date
    UNION ALL SELECT 'fct_transactions', 'rule', 'transaction_amount', count(*) FROM transactions
              WHERE transaction_type = 'Premium Payment' AND transaction_amount < 0
)
SELECT 'marts' AS layer, *, failures = 0 AS passed FROM outcomes
