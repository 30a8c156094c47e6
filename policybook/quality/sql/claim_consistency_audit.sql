WITH terms AS (
    SELECT policy_id, min(policy_start_date) AS started_on, max(coverage_amount) AS coverage
    FROM raw_policies GROUP BY ALL
)
SELECT claim_id, policy_id, finding
FROM (
    SELECT claim_id, policy_id,
           days_to_settlement <> settlement_date - claim_date AS days_mismatch,
           claim_date < started_on AS before_policy_start,
           claim_amount > coverage AS over_coverage,
           settlement_amount > claim_amount AS overpaid,
           claim_status IS DISTINCT FROM 'Settled' AND settlement_amount > 0 AS paid_unsettled,
           claim_status = 'Settled' AND (settlement_date IS NULL OR settlement_amount IS NULL
                                         OR days_to_settlement IS NULL) AS settled_incomplete
    FROM raw_claims LEFT JOIN terms USING (policy_id)
) UNPIVOT (applies FOR finding IN (COLUMNS(* EXCLUDE (claim_id, policy_id))))
WHERE applies
