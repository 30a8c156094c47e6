SELECT total_settlement_amount FROM ${metric_totals}
