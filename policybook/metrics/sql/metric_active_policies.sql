SELECT active_policies FROM ${metric_totals}
