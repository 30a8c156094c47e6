SELECT date_day FROM ${dim_dates} WHERE date_day <= DATE '2025-12-31'
