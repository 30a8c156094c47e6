WITH customers AS (
    SELECT customer_id,
           CASE WHEN customer_id IS NULL OR customer_name IS NULL THEN 'missing_value'
                WHEN count(*) OVER (PARTITION BY customer_id) > 1 THEN 'repeated_key'
                ELSE 'certified' END AS verdict
    FROM raw_customers
), policies AS (
    SELECT policy_id, annual_premium,
           CASE WHEN policy_id IS NULL OR customer_id IS NULL OR policy_number IS NULL
                     OR policy_type IS NULL OR policy_status IS NULL THEN 'missing_value'
                WHEN count(*) OVER (PARTITION BY policy_id) > 1
                     OR count(*) OVER (PARTITION BY policy_number) > 1 THEN 'repeated_key'
                WHEN coverage_amount < 0 OR annual_premium < 0 THEN 'broken_rule'
                WHEN customer_id NOT IN (SELECT customer_id FROM customers
                                         WHERE verdict = 'certified') THEN 'no_parent'
                ELSE 'certified' END AS verdict
    FROM raw_policies
), certified_policies AS (
    SELECT policy_id FROM policies WHERE verdict = 'certified'
), claims AS (
    SELECT claim_amount,
           CASE WHEN claim_id IS NULL OR policy_id IS NULL OR claim_number IS NULL
                     OR claim_status IS NULL OR claim_date IS NULL THEN 'missing_value'
                WHEN count(*) OVER (PARTITION BY claim_id) > 1
                     OR count(*) OVER (PARTITION BY claim_number) > 1 THEN 'repeated_key'
                WHEN claim_amount < 0 OR settlement_amount < 0
                     OR settlement_date < claim_date THEN 'broken_rule'
                WHEN policy_id NOT IN (FROM certified_policies) THEN 'no_parent'
                ELSE 'certified' END AS verdict
    FROM raw_claims
), transactions AS (
    SELECT transaction_amount,
           CASE WHEN transaction_id IS NULL OR policy_id IS NULL OR transaction_type IS NULL
                     OR transaction_status IS NULL OR transaction_date IS NULL THEN 'missing_value'
                WHEN count(*) OVER (PARTITION BY transaction_id) > 1 THEN 'repeated_key'
                WHEN transaction_type = 'Premium Payment' AND transaction_amount < 0
                     THEN 'broken_rule'
                WHEN policy_id NOT IN (FROM certified_policies) THEN 'no_parent'
                ELSE 'certified' END AS verdict
    FROM raw_transactions
)
SELECT table_name, verdict, count(*) AS row_count,
       ifnull(sum(amount), 0)::DECIMAL(28, 2) AS total_amount
FROM (
    SELECT 'raw_customers', verdict, NULL FROM customers
    UNION ALL SELECT 'raw_policies', verdict, annual_premium FROM policies
    UNION ALL SELECT 'raw_claims', verdict, claim_amount FROM claims
    UNION ALL SELECT 'raw_transactions', verdict, transaction_amount FROM transactions
) AS judged(table_name, verdict, amount)
GROUP BY ALL
