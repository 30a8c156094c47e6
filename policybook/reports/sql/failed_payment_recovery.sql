WITH payments AS (SELECT * FROM raw_transactions WHERE transaction_type = 'Premium Payment')
SELECT *, (recovered_on - transaction_date)::INTEGER AS days_to_recover,
       ifnull(days_to_recover <= 30, false) AS recovered_in_30_days
FROM (SELECT transaction_id, policy_id, transaction_date, transaction_amount,
             (SELECT min(paid.transaction_date) FROM payments AS paid
              WHERE paid.transaction_status = 'Completed' AND paid.policy_id = failed.policy_id
                AND paid.transaction_date >= failed.transaction_date) AS recovered_on
      FROM payments AS failed
      WHERE transaction_status = 'Failed')
