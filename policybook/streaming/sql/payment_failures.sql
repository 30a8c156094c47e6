SELECT policy_id, transaction_date AS failed_on, transaction_amount
FROM raw_transactions
WHERE transaction_type = 'Premium Payment' AND transaction_status = 'Failed'
  AND policy_id IS NOT NULL AND transaction_date IS NOT NULL
