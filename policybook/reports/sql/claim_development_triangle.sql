WITH cells AS (
    SELECT claim_category, filing_year, development_year::INTEGER AS development_year,
           count(*) FILTER (paid_in = development_year) AS settled_claims,
           sum(if(paid_in = development_year, settlement_amount, 0))::DECIMAL(28, 2) AS paid
    FROM ${developed_claims}, range(10) AS years(development_year)
    WHERE filing_year + development_year <= 2025
    GROUP BY ALL
)
SELECT *, sum(paid) OVER (PARTITION BY claim_category, filing_year ORDER BY development_year)
              ::DECIMAL(28, 2) AS cumulative_paid
FROM cells
