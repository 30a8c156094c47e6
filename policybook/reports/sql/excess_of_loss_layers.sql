WITH layers(attachment, exhaustion) AS (
    VALUES (0, 10000), (10000, 25000), (25000, 100000), (100000, 250000), (250000, NULL)
), totals AS (
    SELECT year(claim_date)::INTEGER AS filing_year, attachment, exhaustion,
           count(*) AS claims_in_layer,
           sum(least(settlement_amount, exhaustion) - attachment)::DECIMAL(28, 2) AS layer_paid
    FROM raw_claims JOIN layers ON settlement_amount > attachment
    WHERE claim_status = 'Settled'
    GROUP BY ALL
)
SELECT *, layer_paid / sum(layer_paid) OVER (PARTITION BY filing_year) AS share_of_year FROM totals
