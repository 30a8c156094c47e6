-- The statements for the source tables are reused by giving the loaded data their names.
WITH loaded AS (
    SELECT feed, fields AS f FROM ${judged_lines} WHERE fields IS NOT NULL
), raw_layer AS (
    WITH raw_customers(customer_id, customer_name) AS (
        SELECT f[1], f[2] FROM loaded WHERE feed = 'customers'
    ), raw_policies(policy_id, customer_id, policy_number) AS (
        SELECT f[1], f[2], f[3] FROM loaded WHERE feed = 'policies'
    ), raw_claims(claim_id, policy_id, claim_number) AS (
        SELECT f[1], f[2], f[3] FROM loaded WHERE feed = 'claims'
    ), raw_transactions(transaction_id, policy_id) AS (
        SELECT f[1], f[2] FROM loaded WHERE feed = 'transactions'
    )
    SELECT *, (SELECT count(*) FROM loaded WHERE 'raw_' || feed = table_name) AS row_count
    FROM ${quality_raw_layer}
), typed_layers AS (
    WITH raw_customers AS (SELECT * RENAME (state_code AS state) FROM ${stg_customers}),
         raw_policies AS (
             SELECT * RENAME (annual_premium_amount AS annual_premium) FROM ${stg_policies}),
         raw_claims AS ${stg_claims},
         raw_transactions AS ${stg_transactions},
         sizes AS (
             SELECT table_name, row_count FROM ${marts_build}
             UNION ALL SELECT 'stg_customers', count(*) FROM raw_customers
             UNION ALL SELECT 'stg_policies', count(*) FROM raw_policies
             UNION ALL SELECT 'stg_claims', count(*) FROM raw_claims
             UNION ALL SELECT 'stg_transactions', count(*) FROM raw_transactions)
    SELECT *
    FROM (FROM ${quality_staging_layer} UNION ALL FROM ${quality_mart_layer})
    JOIN sizes USING (table_name)
)
SELECT layer, table_name, row_count, count(*) AS check_count,
       count(*) FILTER (NOT passed) AS failed_checks
FROM (FROM raw_layer UNION ALL BY NAME FROM typed_layers)
GROUP BY ALL
