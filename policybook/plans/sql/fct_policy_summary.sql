SELECT policy_id, customer_id, policy_number, policy_type, policy_status, policy_start_date,
       is_active_policy, state_code, customer_segment, age_band, coverage_amount,
       annual_premium_amount,
       ifnull(COLUMNS(cash.* EXCLUDE (policy_id)), 0),
       ifnull(COLUMNS(losses.* EXCLUDE (policy_id)), 0)
FROM ${fct_policies} AS policies
LEFT JOIN ${policy_premium_totals} AS cash USING (policy_id)
LEFT JOIN ${policy_claim_totals} AS losses USING (policy_id)
LEFT JOIN ${dim_customers} AS customers USING (customer_id)
