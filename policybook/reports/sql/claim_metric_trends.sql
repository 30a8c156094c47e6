WITH daily AS (
    SELECT policy_type AS line, claim_date, count(*) AS n
    FROM raw_claims LEFT JOIN raw_policies USING (policy_id)
    WHERE claim_id IS NOT NULL AND claim_date IS NOT NULL
    GROUP BY ALL
)
SELECT policy_type, date_day,
       sum(if(claim_date = date_day, n, 0))::BIGINT AS claim_count,
       sum(if(date_day - claim_date < 30, n, 0))::BIGINT AS trailing_30_days,
       sum(if(year(claim_date) = year(date_day), n, 0))::BIGINT AS year_to_date,
       sum(if(date_day - claim_date >= 364, n, 0))::BIGINT AS prior_year_30_days,
       trailing_30_days / nullif(prior_year_30_days, 0) AS year_over_year
FROM (SELECT DISTINCT line AS policy_type FROM daily) AS lines
JOIN ${report_days} AS days ON true
LEFT JOIN daily
    ON line IS NOT DISTINCT FROM policy_type AND claim_date BETWEEN date_day - 393 AND date_day
GROUP BY policy_type, date_day
