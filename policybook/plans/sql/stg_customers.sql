SELECT ids[1] AS customer_id, texts[2] AS customer_name, texts[3] AS state_code, counts[4] AS age,
       texts[5] AS customer_segment
FROM ${read_fields}
WHERE feed = 'customers'
  AND (texts[1] IS NULL OR ids[1] IS NOT NULL)
  AND (texts[4] IS NULL OR counts[4] IS NOT NULL)
