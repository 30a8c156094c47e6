SELECT customer_id, customer_name, state AS state_code, age,
       CASE WHEN age IS NULL THEN 'Unknown'
            WHEN age < 30 THEN '18-29'
            WHEN age < 45 THEN '30-44'
            WHEN age < 60 THEN '45-59'
            ELSE '60+' END AS age_band,
       customer_segment
FROM raw_customers
