WITH filled AS (
    UNPIVOT (SELECT 'stg_customers' AS view_name, count(*) AS row_count,
                    count(COLUMNS(* EXCLUDE (loaded_at))) FROM raw_customers
             UNION ALL BY NAME
             SELECT 'stg_policies' AS view_name, count(*) AS row_count,
                    count(COLUMNS(* EXCLUDE (loaded_at))) FROM raw_policies
             UNION ALL BY NAME
             SELECT 'stg_claims' AS view_name, count(*) AS row_count,
                    count(COLUMNS(* EXCLUDE (loaded_at))) FROM raw_claims
             UNION ALL BY NAME
             SELECT 'stg_transactions' AS view_name, count(*) AS row_count,
                    count(COLUMNS(* EXCLUDE (loaded_at))) FROM raw_transactions)
    ON COLUMNS(* EXCLUDE (view_name, row_count)) INTO NAME raw_name VALUE filled_count
)
SELECT view_name,
       CASE raw_name WHEN 'state' THEN 'state_code'
                     WHEN 'annual_premium' THEN 'annual_premium_amount'
                     ELSE raw_name END AS column_name,
       CASE WHEN suffix(column_name, '_id') THEN 'bigint'
            WHEN suffix(column_name, '_amount') THEN 'decimal(18,2)'
            WHEN suffix(column_name, '_date') THEN 'date'
            WHEN column_name IN ('age', 'days_to_settlement') THEN 'int'
            ELSE 'string' END AS data_type,
       row_count, filled_count
FROM filled
