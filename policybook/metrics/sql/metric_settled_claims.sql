SELECT settled_claims FROM ${metric_totals}
