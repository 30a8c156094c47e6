SELECT 'dim_customers' AS table_name, customer_id AS key_value, to_json(mart) AS content
FROM ${dim_customers} AS mart
UNION ALL
SELECT 'fct_policies' AS table_name, policy_id AS key_value, to_json(mart) AS content
FROM ${fct_policies} AS mart
UNION ALL
SELECT 'fct_claims' AS table_name, claim_id AS key_value, to_json(mart) AS content
FROM ${fct_claims} AS mart
UNION ALL
SELECT 'fct_transactions' AS table_name, transaction_id AS key_value, to_json(mart) AS content
FROM ${fct_transactions} AS mart
UNION ALL
SELECT 'fct_policy_summary' AS table_name, policy_id AS key_value, to_json(mart) AS content
FROM ${fct_policy_summary} AS mart
