WITH busy AS (
    SELECT policy_id FROM raw_claims
    WHERE (claim_status IN ('Settled', 'Denied') AND loaded_at IS NOT NULL
           AND greatest(loaded_at::DATE, claim_date, settlement_date) < '2021-01-01') IS NOT TRUE
    UNION
    SELECT policy_id FROM raw_transactions
    WHERE loaded_at IS NULL OR greatest(loaded_at::DATE, transaction_date) >= '2021-01-01'
), dormant AS (
    SELECT customer_id FROM raw_customers
    GROUP BY ALL HAVING count(loaded_at) = count(*) AND max(loaded_at) < '2021-01-01'
    EXCEPT
    SELECT customer_id FROM raw_policies
    WHERE (policy_status IN ('Lapsed', 'Cancelled', 'Expired') AND loaded_at IS NOT NULL
           AND greatest(loaded_at::DATE, policy_start_date) < '2021-01-01') IS NOT TRUE
       OR policy_id IN (FROM busy)
), purged_ids AS (
    SELECT policy_id FROM raw_policies SEMI JOIN dormant USING (customer_id)
    EXCEPT
    SELECT policy_id FROM raw_policies ANTI JOIN dormant USING (customer_id)
)
SELECT table_name, all_rows - kept_rows AS purged_rows, kept_rows,
       ifnull(amount, 0)::DECIMAL(28, 2) AS kept_amount
FROM (
    SELECT 'raw_customers', (SELECT count(*) FROM raw_customers), count(*), NULL
    FROM raw_customers ANTI JOIN dormant USING (customer_id)
    UNION ALL
    SELECT 'raw_policies', (SELECT count(*) FROM raw_policies), count(*), sum(annual_premium)
    FROM raw_policies ANTI JOIN dormant USING (customer_id)
    UNION ALL
    SELECT 'raw_claims', (SELECT count(*) FROM raw_claims), count(*), sum(claim_amount)
    FROM raw_claims ANTI JOIN purged_ids USING (policy_id)
    UNION ALL
    SELECT 'raw_transactions', (SELECT count(*) FROM raw_transactions), count(*),
           sum(transaction_amount)
    FROM raw_transactions ANTI JOIN purged_ids USING (policy_id)
) AS counted(table_name, all_rows, kept_rows, amount)
