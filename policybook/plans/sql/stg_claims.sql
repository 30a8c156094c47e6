SELECT ids[1] AS claim_id, ids[2] AS policy_id, texts[3] AS claim_number,
       texts[5] AS claim_category, texts[7] AS claim_status, amounts[6] AS claim_amount,
       amounts[9] AS settlement_amount, days[4] AS claim_date, days[8] AS settlement_date,
       counts[10] AS days_to_settlement
FROM ${read_fields}
WHERE feed = 'claims'
  AND (texts[1] IS NULL OR ids[1] IS NOT NULL)
  AND (texts[2] IS NULL OR ids[2] IS NOT NULL)
  AND (texts[4] IS NULL OR days[4] IS NOT NULL)
  AND (texts[6] IS NULL OR amounts[6] IS NOT NULL)
  AND (texts[8] IS NULL OR days[8] IS NOT NULL)
  AND (texts[9] IS NULL OR amounts[9] IS NOT NULL)
  AND (texts[10] IS NULL OR counts[10] IS NOT NULL)
