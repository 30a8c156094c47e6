SELECT claim_id, policy_id, claim_number, claim_category, claim_status, claim_amount,
       settlement_amount, claim_date, settlement_date, days_to_settlement
FROM raw_claims
