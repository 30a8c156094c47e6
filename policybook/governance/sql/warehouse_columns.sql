-- The catalog without its descriptions, whose wording is not fixed.
WITH counted AS (
    SELECT 'raw' AS layer, 'raw_customers' AS table_name, count(*) AS row_count,
           {'kind': typeof(any_value(COLUMNS(*))), 'filled': count(COLUMNS(*))}
    FROM raw_customers
    UNION ALL BY NAME
    SELECT 'raw' AS layer, 'raw_policies' AS table_name, count(*) AS row_count,
           {'kind': typeof(any_value(COLUMNS(*))), 'filled': count(COLUMNS(*))}
    FROM raw_policies
    UNION ALL BY NAME
    SELECT 'raw' AS layer, 'raw_claims' AS table_name, count(*) AS row_count,
           {'kind': typeof(any_value(COLUMNS(*))), 'filled': count(COLUMNS(*))}
    FROM raw_claims
    UNION ALL BY NAME
    SELECT 'raw' AS layer, 'raw_transactions' AS table_name, count(*) AS row_count,
           {'kind': typeof(any_value(COLUMNS(*))), 'filled': count(COLUMNS(*))}
    FROM raw_transactions
    UNION ALL BY NAME
    SELECT 'staging' AS layer, 'stg_customers' AS table_name, count(*) AS row_count,
           {'kind': typeof(any_value(COLUMNS(*))), 'filled': count(COLUMNS(*))}
    FROM (SELECT * EXCLUDE (loaded_at) RENAME (state AS state_code) FROM raw_customers)
    UNION ALL BY NAME
    SELECT 'staging' AS layer, 'stg_policies' AS table_name, count(*) AS row_count,
           {'kind': typeof(any_value(COLUMNS(*))), 'filled': count(COLUMNS(*))}
    FROM (SELECT * EXCLUDE (loaded_at) RENAME (annual_premium AS annual_premium_amount)
          FROM raw_policies)
    UNION ALL BY NAME
    SELECT 'staging' AS layer, 'stg_claims' AS table_name, count(*) AS row_count,
           {'kind': typeof(any_value(COLUMNS(*))), 'filled': count(COLUMNS(*))}
    FROM (SELECT * EXCLUDE (loaded_at) FROM raw_claims)
    UNION ALL BY NAME
    SELECT 'staging' AS layer, 'stg_transactions' AS table_name, count(*) AS row_count,
           {'kind': typeof(any_value(COLUMNS(*))), 'filled': count(COLUMNS(*))}
    FROM (SELECT * EXCLUDE (loaded_at) FROM raw_transactions)
    UNION ALL BY NAME
    SELECT 'marts' AS layer, 'dim_customers' AS table_name, count(*) AS row_count,
           {'kind': typeof(any_value(COLUMNS(*))), 'filled': count(COLUMNS(*))}
    FROM ${dim_customers}
    UNION ALL BY NAME
    SELECT 'marts' AS layer, 'dim_dates' AS table_name, count(*) AS row_count,
           {'kind': typeof(any_value(COLUMNS(*))), 'filled': count(COLUMNS(*))}
    FROM ${dim_dates}
    UNION ALL BY NAME
    SELECT 'marts' AS layer, 'fct_policies' AS table_name, count(*) AS row_count,
           {'kind': typeof(any_value(COLUMNS(*))), 'filled': count(COLUMNS(*))}
    FROM ${fct_policies}
    UNION ALL BY NAME
    SELECT 'marts' AS layer, 'fct_claims' AS table_name, count(*) AS row_count,
           {'kind': typeof(any_value(COLUMNS(*))), 'filled': count(COLUMNS(*))}
    FROM ${fct_claims}
    UNION ALL BY NAME
    SELECT 'marts' AS layer, 'fct_transactions' AS table_name, count(*) AS row_count,
           {'kind': typeof(any_value(COLUMNS(*))), 'filled': count(COLUMNS(*))}
    FROM ${fct_transactions}
    UNION ALL BY NAME
    SELECT 'marts' AS layer, 'fct_policy_summary' AS table_name, count(*) AS row_count,
           {'kind': typeof(any_value(COLUMNS(*))), 'filled': count(COLUMNS(*))}
    FROM ${fct_policy_summary}
)
SELECT layer, table_name, column_name,
       CASE figures.kind WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
                         WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(figures.kind) END
           AS data_type,
       row_count, figures.filled AS filled_count
FROM (UNPIVOT counted ON COLUMNS(* EXCLUDE (layer, table_name, row_count))
      INTO NAME column_name VALUE figures)
