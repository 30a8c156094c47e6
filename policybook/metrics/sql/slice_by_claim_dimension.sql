SELECT claim_category, claim_status, is_settled_claim, count(claim_id) AS claim_count,
       count(*) FILTER (is_settled_claim) AS settled_claims
FROM ${fct_claims}
GROUP BY ALL
