WITH staged(feed, n, amount) AS (
    SELECT 'customers', count(*), NULL FROM ${stg_customers}
    UNION ALL SELECT 'policies', count(*), sum(annual_premium_amount) FROM ${stg_policies}
    UNION ALL SELECT 'claims', count(*), sum(claim_amount) FROM ${stg_claims}
    UNION ALL SELECT 'transactions', count(*), sum(transaction_amount) FROM ${stg_transactions}
)
SELECT feed, count(*) FILTER (accepted) AS accepted_files,
       count(*) FILTER (NOT accepted) AS refused_files,
       sum(rejected_rows)::BIGINT AS rejected_rows,
       (sum(loaded_rows) - ifnull(n, 0))::BIGINT AS unreadable_rows,
       ifnull(n, 0) AS staged_rows, ifnull(amount, 0)::DECIMAL(28, 2) AS staged_amount
FROM ${extract_load} AS files LEFT JOIN staged USING (feed)
GROUP BY feed, n, amount
