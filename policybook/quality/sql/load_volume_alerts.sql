WITH daily(table_name, day, n) AS (
    SELECT 'raw_claims', loaded_at::DATE, count(*) FROM raw_claims GROUP BY ALL
    UNION ALL
    SELECT 'raw_transactions', loaded_at::DATE, count(*) FROM raw_transactions GROUP BY ALL
), days AS (
    SELECT table_name, date_day AS load_day
    FROM unnest(['raw_claims', 'raw_transactions']) AS t(table_name), ${report_days}
), counted AS (
    SELECT days.*, ifnull(sum(n) FILTER (day = load_day), 0)::BIGINT AS row_count,
           ifnull(sum(n) FILTER (day < load_day), 0) AS earlier
    FROM days LEFT JOIN daily
        ON daily.table_name = days.table_name AND day BETWEEN load_day - 28 AND load_day
    GROUP BY ALL
)
SELECT table_name, load_day, row_count, earlier / 28 AS baseline,
       CASE WHEN 56 * row_count < earlier THEN 'low'
            WHEN 56 * row_count > 3 * earlier THEN 'high' ELSE 'ok' END AS alert
FROM counted
