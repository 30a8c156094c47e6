SELECT policy_id,
       ifnull(sum(cash) FILTER (transaction_type = 'Premium Payment'), 0)::DECIMAL(28, 2)
           AS total_premium_paid,
       ifnull(sum(cash) FILTER (transaction_type = 'Adjustment'), 0)::DECIMAL(28, 2)
           AS total_premium_adjustments,
       ifnull(sum(cash), 0)::DECIMAL(28, 2) AS total_net_premium_collected,
       count(*) AS transaction_count
FROM (SELECT *, if(is_completed_transaction, transaction_amount, NULL) AS cash
      FROM ${fct_transactions})
GROUP BY ALL
