SELECT d AS date_day, year(d) AS year_number, quarter(d) AS quarter_number,
       month(d) AS month_number, monthname(d) AS month_name, day(d) AS day_of_month,
       dayofyear(d) AS day_of_year, dayofweek(d) AS day_of_week, dayname(d) AS day_name,
       weekofyear(d) AS week_of_year, isodow(d) > 5 AS is_weekend,
       format('{}-{:02d}', year(d), month(d)) AS year_month,
       format('{}-Q{}', year(d), quarter(d)) AS year_quarter
FROM (SELECT moment::DATE AS d
      FROM generate_series(DATE '2018-01-01', DATE '2028-12-31', INTERVAL 1 DAY) AS days(moment))
