SELECT transaction_id, policy_id, customer_id, transaction_type, transaction_status,
       transaction_date, transaction_amount,
       transaction_status IS NOT DISTINCT FROM 'Completed' AS is_completed_transaction
FROM raw_transactions LEFT JOIN raw_policies USING (policy_id)
