WITH progress AS (
    SELECT policy_id, settlement_date AS exhausted_on,
           sum(settlement_amount) OVER so_far::DECIMAL(28, 2) AS paid_by_then,
           count(*) OVER so_far AS claims_by_then,
           sum(settlement_amount) OVER (PARTITION BY policy_id)::DECIMAL(28, 2) AS total_paid
    FROM raw_claims
    WHERE claim_status = 'Settled' AND settlement_date IS NOT NULL AND settlement_amount IS NOT NULL
    WINDOW so_far AS (PARTITION BY policy_id ORDER BY settlement_date)
)
SELECT *
FROM (SELECT policy_id, max(coverage_amount) AS coverage_amount FROM raw_policies GROUP BY ALL)
JOIN progress USING (policy_id)
WHERE coverage_amount > 0 AND paid_by_then >= coverage_amount
QUALIFY row_number() OVER (PARTITION BY policy_id ORDER BY exhausted_on) = 1
