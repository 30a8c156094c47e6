SELECT total_annual_premium FROM ${metric_totals}
