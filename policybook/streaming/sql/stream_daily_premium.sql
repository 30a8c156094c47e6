SELECT transaction_date, policy_type, count(*) AS transaction_count,
       sum(if(transaction_type = 'Premium Payment', cash, 0))::DECIMAL(28, 2) AS total_premium_paid,
       sum(if(transaction_type = 'Adjustment', cash, 0))::DECIMAL(28, 2)
           AS total_premium_adjustments,
       sum(cash)::DECIMAL(28, 2) AS total_net_premium_collected
FROM (SELECT *, if(transaction_status = 'Completed', ifnull(transaction_amount, 0), 0) AS cash
      FROM raw_transactions)
LEFT JOIN raw_policies USING (policy_id)
GROUP BY ALL
