WITH policies AS (
    SELECT * FROM raw_policies WHERE policy_start_date IS NOT NULL AND annual_premium > 0
), entries AS (
    SELECT policy_type, policy_start_date + unnest(range(365))::INTEGER AS day, annual_premium
    FROM policies
    UNION ALL BY NAME
    SELECT policy_type, claim_date AS day, settlement_amount
    FROM raw_claims JOIN policies USING (policy_id)
    WHERE claim_status = 'Settled' AND claim_date - policy_start_date BETWEEN 0 AND 364
)
SELECT policy_type, date_trunc('month', day)::DATE AS month_start,
       count(annual_premium) AS exposure_days, sum(annual_premium) / 365 AS earned_premium,
       ifnull(sum(settlement_amount), 0)::DECIMAL(28, 2) AS settlement_paid,
       settlement_paid / earned_premium AS earned_loss_ratio
FROM entries
GROUP BY policy_type, month_start
