WITH claims AS ${developed_claims},
factors AS (
    SELECT claim_category AS category, d,
           sum(if(paid_in <= d + 1, settlement_amount, 0)) AS later,
           sum(if(paid_in <= d, settlement_amount, 0)) AS earlier
    FROM claims, range(9) AS years(d)
    WHERE filing_year + d <= 2024
    GROUP BY ALL
), paid AS (
    SELECT claim_category, filing_year, sum(settlement_amount)::DECIMAL(28, 2) AS paid_to_date
    FROM claims GROUP BY ALL
), projected AS (
    SELECT paid.*, ifnull(product(later / earlier), 1) AS development_factor
    FROM paid LEFT JOIN factors
        ON category IS NOT DISTINCT FROM claim_category AND d >= 2025 - filing_year AND earlier > 0
    GROUP BY ALL
)
SELECT *, paid_to_date::DOUBLE * development_factor AS ultimate_paid,
       ultimate_paid - paid_to_date::DOUBLE AS reserve
FROM projected
