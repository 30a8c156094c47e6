SELECT claim_category, filing_year, len(days) AS settled_claims,
       days[(50 * len(days) + 99) // 100] AS p50_days,
       days[(90 * len(days) + 99) // 100] AS p90_days,
       days[(99 * len(days) + 99) // 100] AS p99_days,
       len([d FOR d IN days IF d <= 30]) / len(days) AS within_30_days_share
FROM (SELECT claim_category, year(claim_date)::INTEGER AS filing_year,
             list_sort(list(days_to_settlement)) AS days
      FROM raw_claims
      WHERE claim_status = 'Settled' AND days_to_settlement IS NOT NULL
      GROUP BY ALL)
