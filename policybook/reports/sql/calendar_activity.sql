SELECT calendar.*,
       count(*) FILTER (fact = 'policies') AS policies_started,
       count(*) FILTER (fact = 'claims') AS claims_filed,
       count(*) FILTER (fact = 'transactions') AS transactions_recorded
FROM ${dim_dates} AS calendar LEFT JOIN ${dated_facts} AS facts USING (date_day)
GROUP BY ALL
