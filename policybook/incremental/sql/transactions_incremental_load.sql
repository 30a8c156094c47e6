SELECT transaction_id, policy_id, customer_id, transaction_type, transaction_status,
       transaction_date, transaction_amount,
       transaction_status IS NOT DISTINCT FROM 'Completed' AS is_completed_transaction
FROM raw_transactions
LEFT JOIN (SELECT policy_id, min(customer_id) AS customer_id FROM raw_policies GROUP BY ALL)
    USING (policy_id)
WHERE transaction_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY transaction_id
    ORDER BY loaded_at DESC NULLS LAST, transaction_status, transaction_date, transaction_amount,
             policy_id, transaction_type) = 1
