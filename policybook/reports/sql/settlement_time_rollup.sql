SELECT ifnull(category, 'ALL') AS claim_category, count(*) AS settled_claim_count,
       round(10 * sum(days) / count(days)) / 10 AS avg_days_to_settlement,
       min(days) AS min_days_to_settlement, max(days) AS max_days_to_settlement
FROM (SELECT claim_category AS category, days_to_settlement AS days
      FROM ${fct_claims} WHERE is_settled_claim)
GROUP BY GROUPING SETS ((category), ())
ORDER BY 1
