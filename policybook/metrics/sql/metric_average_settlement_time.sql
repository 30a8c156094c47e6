SELECT average_time_to_claim_settlement FROM ${metric_totals}
