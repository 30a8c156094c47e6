SELECT claim_category, date_day,
       count(*) FILTER (claim_date = date_day) AS actual_claims,
       count(*) FILTER (claim_date = date_day - 364) AS baseline_claims
FROM raw_claims JOIN ${dim_dates} AS days ON year(date_day) = 2025
GROUP BY claim_category, date_day
HAVING count(*) FILTER (year(claim_date) < 2025) >= 100
