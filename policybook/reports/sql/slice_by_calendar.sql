SELECT fact, year_quarter, is_weekend, count(*) AS row_count,
       sum(amount)::DECIMAL(28, 2) AS total_amount
FROM ${dated_facts} AS facts LEFT JOIN ${dim_dates} AS calendar USING (date_day)
GROUP BY ALL
