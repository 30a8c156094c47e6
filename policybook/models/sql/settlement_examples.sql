SELECT claim_id,
       CASE WHEN actual_days IS NULL THEN 'score'
            WHEN year(claim_date) < 2024 THEN 'train' ELSE 'test' END AS split,
       actual_days
FROM (SELECT *, if(claim_status = 'Settled' AND days_to_settlement >= 0, days_to_settlement, NULL)
                    AS actual_days
      FROM raw_claims)
QUALIFY count(claim_id) OVER (PARTITION BY claim_id) = 1 AND claim_date IS NOT NULL
