WITH summary AS ${fct_policy_summary},
     known AS (SELECT DISTINCT policy_id, true AS is_known FROM raw_policies),
totals(measure, source, unmatched, summed) AS (
    SELECT 'annual_premium_amount', sum(annual_premium), 0,
           (SELECT sum(annual_premium_amount) FROM summary)
    FROM raw_policies
    UNION ALL
    SELECT 'total_claim_amount', sum(claim_amount), sum(claim_amount) FILTER (is_known IS NULL),
           (SELECT sum(total_claim_amount) FROM summary)
    FROM raw_claims LEFT JOIN known USING (policy_id)
    UNION ALL
    SELECT 'total_settlement_paid', sum(settlement_amount),
           sum(settlement_amount) FILTER (is_known IS NULL),
           (SELECT sum(total_settlement_paid) FROM summary)
    FROM raw_claims LEFT JOIN known USING (policy_id) WHERE claim_status = 'Settled'
    UNION ALL
    SELECT 'total_net_premium_collected', sum(transaction_amount),
           sum(transaction_amount) FILTER (is_known IS NULL),
           (SELECT sum(total_net_premium_collected) FROM summary)
    FROM raw_transactions LEFT JOIN known USING (policy_id) WHERE transaction_status = 'Completed'
)
SELECT measure,
       ifnull(source, 0)::DECIMAL(28, 2) AS source_total,
       ifnull(unmatched, 0)::DECIMAL(28, 2) AS unmatched_total,
       (ifnull(summed, 0) - source_total + unmatched_total)::DECIMAL(28, 2) AS repeated_total,
       ifnull(summed, 0)::DECIMAL(28, 2) AS summary_total
FROM totals
