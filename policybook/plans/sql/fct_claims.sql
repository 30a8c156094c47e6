SELECT claim_id, policy_id, customer_id, claim_number, claim_category, claim_status, claim_date,
       settlement_date, claim_amount, settlement_amount, days_to_settlement,
       claim_status IS NOT DISTINCT FROM 'Settled' AS is_settled_claim
FROM raw_claims LEFT JOIN raw_policies USING (policy_id)
