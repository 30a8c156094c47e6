SELECT *, sum(transaction_amount) OVER so_far::DECIMAL(28, 2) AS running_net_premium,
       count(*) OVER so_far AS entries_so_far
FROM (SELECT transaction_id, policy_id, transaction_date, transaction_amount
      FROM raw_transactions WHERE transaction_status = 'Completed')
WHERE COLUMNS(*) IS NOT NULL
WINDOW so_far AS (PARTITION BY policy_id ORDER BY transaction_date, transaction_id)
