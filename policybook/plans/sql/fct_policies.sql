SELECT policy_id, customer_id, policy_number, policy_type, policy_status, policy_start_date,
       coverage_amount, annual_premium AS annual_premium_amount,
       policy_status IS NOT DISTINCT FROM 'Active' AS is_active_policy
FROM raw_policies
