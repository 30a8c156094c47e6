SELECT ids[1] AS policy_id, ids[2] AS customer_id, texts[3] AS policy_number,
       texts[4] AS policy_type, texts[8] AS policy_status, amounts[5] AS coverage_amount,
       amounts[6] AS annual_premium_amount, days[7] AS policy_start_date
FROM ${read_fields}
WHERE feed = 'policies'
  AND (texts[1] IS NULL OR ids[1] IS NOT NULL)
  AND (texts[2] IS NULL OR ids[2] IS NOT NULL)
  AND (texts[5] IS NULL OR amounts[5] IS NOT NULL)
  AND (texts[6] IS NULL OR amounts[6] IS NOT NULL)
  AND (texts[7] IS NULL OR days[7] IS NOT NULL)
