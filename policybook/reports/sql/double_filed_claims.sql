SELECT *, lag(claim_id) OVER same_loss AS previous_claim_id,
       (claim_date - lag(claim_date) OVER same_loss)::INTEGER AS days_apart
FROM (SELECT DISTINCT claim_id, policy_id, claim_category, claim_amount, claim_date FROM raw_claims)
WHERE COLUMNS(*) IS NOT NULL
WINDOW same_loss AS (
    PARTITION BY policy_id, claim_category, claim_amount ORDER BY claim_date, claim_id)
QUALIFY previous_claim_id <> claim_id AND days_apart <= 7
