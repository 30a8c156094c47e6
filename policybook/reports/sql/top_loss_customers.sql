WITH losses AS (
    SELECT customer_id, count(*) AS settled_claims,
           sum(settlement_amount)::DECIMAL(28, 2) AS total_settlement_paid
    FROM (SELECT DISTINCT customer_id, policy_id FROM raw_policies)
    JOIN raw_claims USING (policy_id)
    WHERE claim_status = 'Settled'
    GROUP BY ALL
)
SELECT state AS state_code,
       row_number() OVER (PARTITION BY state ORDER BY total_settlement_paid DESC, customer_id)
           ::INTEGER AS loss_rank,
       customer_id, settled_claims, total_settlement_paid
FROM (SELECT DISTINCT customer_id, state FROM raw_customers) JOIN losses USING (customer_id)
WHERE total_settlement_paid > 0
QUALIFY loss_rank <= 10
