SELECT ids[1] AS transaction_id, ids[2] AS policy_id, texts[4] AS transaction_type,
       texts[6] AS transaction_status, amounts[5] AS transaction_amount,
       days[3] AS transaction_date
FROM ${read_fields}
WHERE feed = 'transactions'
  AND (texts[1] IS NULL OR ids[1] IS NOT NULL)
  AND (texts[2] IS NULL OR ids[2] IS NOT NULL)
  AND (texts[3] IS NULL OR days[3] IS NOT NULL)
  AND (texts[5] IS NULL OR amounts[5] IS NOT NULL)
