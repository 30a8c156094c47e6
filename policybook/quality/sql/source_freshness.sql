WITH loads(table_name, loaded_at, delay) AS (
    SELECT 'raw_customers', loaded_at, NULL FROM raw_customers
    UNION ALL
    SELECT 'raw_policies', loaded_at, loaded_at::DATE - policy_start_date FROM raw_policies
    UNION ALL
    SELECT 'raw_claims', loaded_at, loaded_at::DATE - claim_date FROM raw_claims
    UNION ALL
    SELECT 'raw_transactions', loaded_at, loaded_at::DATE - transaction_date FROM raw_transactions
)
SELECT table_name, count(loads.table_name) AS row_count, max(loaded_at) AS last_loaded_at,
       date_diff('microsecond', last_loaded_at, TIMESTAMP '2026-01-02 12:00:00') / 3.6e9
           AS age_hours,
       CASE WHEN age_hours <= 24 THEN 'pass' WHEN age_hours <= 48 THEN 'warn' ELSE 'error' END
           AS status,
       count(*) FILTER (delay > 7) AS late_rows, max(delay)::INTEGER AS max_delay_days
FROM unnest(['raw_customers', 'raw_policies', 'raw_claims', 'raw_transactions']) AS t(table_name)
LEFT JOIN loads USING (table_name)
GROUP BY table_name
