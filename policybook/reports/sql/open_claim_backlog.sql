SELECT date_day,
       count(*) FILTER (claim_date = date_day) AS filed_claims,
       count(*) FILTER (closes_on = date_day) AS closed_claims,
       count(*) FILTER (closes_on > date_day) AS open_claims,
       ifnull(sum(claim_amount) FILTER (closes_on > date_day), 0)::DECIMAL(28, 2) AS open_amount,
       count(*) FILTER (closes_on > date_day AND date_day - claim_date > 90) AS open_over_90_days
FROM ${report_days} AS days
LEFT JOIN (SELECT *, ifnull(settlement_date, DATE '9999-12-31') AS closes_on FROM raw_claims)
    ON date_day BETWEEN claim_date AND closes_on
GROUP BY date_day
