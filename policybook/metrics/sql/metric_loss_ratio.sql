SELECT loss_ratio FROM ${metric_totals}
