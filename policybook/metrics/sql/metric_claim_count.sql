SELECT claim_count FROM ${metric_totals}
