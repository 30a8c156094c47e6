SELECT DISTINCT claim_id, policy_id, claim_date, failed_on,
       (claim_date - failed_on)::INTEGER AS days_before
FROM raw_claims JOIN ${payment_failures} AS failures USING (policy_id)
WHERE claim_id IS NOT NULL AND claim_date - failed_on BETWEEN 0 AND 30
