SELECT claim_id,
       CASE WHEN actual_payout IS NULL THEN 'score'
            WHEN year(claim_date) < 2024 THEN 'train' ELSE 'test' END AS split,
       claim_amount, actual_payout
FROM (SELECT *, CASE WHEN claim_status = 'Denied' THEN 0
                     WHEN claim_status = 'Settled' AND settlement_amount >= 0 THEN settlement_amount
                END AS actual_payout
      FROM raw_claims)
QUALIFY count(claim_id) OVER (PARTITION BY claim_id) = 1
        AND claim_date IS NOT NULL AND claim_amount > 0
