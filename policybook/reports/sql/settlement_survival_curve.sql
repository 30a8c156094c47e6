WITH claims AS (
    SELECT claim_category, ifnull(settlement_date <= DATE '2025-12-31', false) AS is_closed,
           (if(is_closed, settlement_date, DATE '2025-12-31') - claim_date)::INTEGER
               AS duration_days
    FROM raw_claims
    WHERE claim_date <= DATE '2025-12-31' AND (settlement_date < claim_date) IS NOT TRUE
), steps AS (
    SELECT claim_category, duration_days, at_risk, count(*) AS closed_claims
    FROM (SELECT *, count(*) OVER (PARTITION BY claim_category ORDER BY duration_days DESC)
                        AS at_risk
          FROM claims)
    WHERE is_closed
    GROUP BY ALL
)
SELECT *, product(1 - closed_claims / at_risk)
              OVER (PARTITION BY claim_category ORDER BY duration_days) AS still_open_share
FROM steps
