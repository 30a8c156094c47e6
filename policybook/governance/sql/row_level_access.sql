WITH grants(role, states) AS (
    VALUES ('head_office', NULL), ('west', ['CA', 'OR', 'WA']), ('coastal', ['CA', 'FL', 'NY']),
           ('guest', [])
), homes AS (SELECT customer_id, list(state) AS own_states FROM raw_customers GROUP BY ALL),
located(table_name, customer_id, amount, own_states) AS (
    SELECT 'dim_customers', customer_id, NULL, [state_code] FROM ${dim_customers}
    UNION ALL
    SELECT 'fct_policy_summary', customer_id, total_settlement_paid, [state_code]
    FROM ${fct_policy_summary}
    UNION ALL
    SELECT 'fct_policies', customer_id, annual_premium_amount, own_states
    FROM ${fct_policies} LEFT JOIN homes USING (customer_id)
    UNION ALL
    SELECT 'fct_claims', customer_id, claim_amount, own_states
    FROM ${fct_claims} LEFT JOIN homes USING (customer_id)
    UNION ALL
    SELECT 'fct_transactions', customer_id, transaction_amount, own_states
    FROM ${fct_transactions} LEFT JOIN homes USING (customer_id)
), seen AS (
    SELECT role, table_name, count(*) AS n, count(DISTINCT customer_id) AS customers,
           sum(amount) AS amount
    FROM located JOIN grants ON states IS NULL OR list_has_any(states, own_states)
    GROUP BY ALL
)
SELECT role, table_name, ifnull(n, 0) AS visible_rows, ifnull(customers, 0) AS visible_customers,
       amount::DECIMAL(28, 2) AS control_total
FROM (SELECT role, unnest(['dim_customers', 'fct_policies', 'fct_claims', 'fct_transactions',
                           'fct_policy_summary']) AS table_name
      FROM grants)
LEFT JOIN seen USING (role, table_name)
