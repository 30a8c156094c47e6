WITH events AS (SELECT DISTINCT * EXCLUDE (loaded_at) FROM raw_transactions)
FROM (WITH raw_transactions AS (FROM events) FROM ${fct_transactions})
