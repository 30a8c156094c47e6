SELECT table_name, row_count, control_total::DECIMAL(28, 2) AS control_total
FROM (
    SELECT 'dim_customers', count(*), NULL FROM ${dim_customers}
    UNION ALL SELECT 'dim_dates', count(*), NULL FROM ${dim_dates}
    UNION ALL SELECT 'fct_policies', count(*), sum(annual_premium_amount) FROM ${fct_policies}
    UNION ALL SELECT 'fct_claims', count(*), sum(claim_amount) FROM ${fct_claims}
    UNION ALL SELECT 'fct_transactions', count(*), sum(transaction_amount) FROM ${fct_transactions}
    UNION ALL
    SELECT 'fct_policy_summary', count(*), sum(total_settlement_paid) FROM ${fct_policy_summary}
) AS totals(table_name, row_count, control_total)
