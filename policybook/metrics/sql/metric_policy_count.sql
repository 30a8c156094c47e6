SELECT policy_count FROM ${metric_totals}
