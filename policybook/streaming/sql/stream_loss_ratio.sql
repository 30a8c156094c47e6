WITH new_claims AS ${claims_upsert}
FROM (WITH raw_claims AS (FROM new_claims) FROM ${loss_ratio_by_policy_type})
