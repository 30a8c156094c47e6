WITH labels AS (
    SELECT 'raw_customers' AS table_name, state, customer_segment FROM raw_customers
    UNION ALL BY NAME
    SELECT 'raw_policies' AS table_name, policy_type, policy_status FROM raw_policies
    UNION ALL BY NAME
    SELECT 'raw_claims' AS table_name, claim_category, claim_status FROM raw_claims
    UNION ALL BY NAME
    SELECT 'raw_transactions' AS table_name, transaction_type, transaction_status
    FROM raw_transactions
), spellings AS (
    SELECT *, count(*) AS row_count
    FROM labels UNPIVOT (spelling FOR column_name IN (COLUMNS(* EXCLUDE (table_name))))
    GROUP BY ALL
)
SELECT *, first(spelling) OVER alike AS usual_spelling,
       first(row_count) OVER alike AS usual_row_count
FROM spellings
WINDOW alike AS (
    PARTITION BY table_name, column_name, lower(regexp_replace(spelling, '[\s\xA0]', '', 'g'))
    ORDER BY row_count DESC, spelling)
QUALIFY spelling <> usual_spelling
