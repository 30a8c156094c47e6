SELECT settlement_date, count(claim_id) AS claim_count,
       count(*) FILTER (is_settled_claim) AS settled_claims,
       avg(days_to_settlement) FILTER (is_settled_claim) AS average_time_to_claim_settlement
FROM ${fct_claims}
GROUP BY ALL
