WITH payouts AS (
    SELECT policy_id, ifnull(sum(settlement_amount) FILTER (claim_status = 'Settled'), 0) AS paid
    FROM (SELECT DISTINCT policy_id FROM raw_policies WHERE policy_id IS NOT NULL)
    LEFT JOIN raw_claims USING (policy_id)
    GROUP BY ALL
), ranked AS (
    SELECT paid, 1 + (row_number() OVER (ORDER BY paid DESC, policy_id) - 1) * 100
                     // count(*) OVER () AS slot
    FROM payouts
)
SELECT slot::INTEGER AS percentile, count(*) AS policy_count,
       sum(paid)::DECIMAL(28, 2) AS total_settlement_paid,
       min(paid)::DECIMAL(28, 2) AS smallest_payout,
       sum(sum(paid)) OVER (ORDER BY slot) / nullif(sum(sum(paid)) OVER (), 0) AS cumulative_share
FROM ranked
GROUP BY slot
