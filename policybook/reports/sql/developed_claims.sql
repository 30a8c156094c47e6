SELECT claim_category, year(claim_date)::INTEGER AS filing_year,
       year(settlement_date) - year(claim_date) AS paid_in, settlement_amount
FROM raw_claims
WHERE claim_status = 'Settled' AND settlement_amount IS NOT NULL
  AND claim_date >= DATE '2016-01-01' AND settlement_date BETWEEN claim_date AND DATE '2025-12-31'
