WITH grains AS (SELECT unnest(['day', 'week', 'month', 'quarter', 'year']) AS grain),
policies AS (
    SELECT grain, date_trunc(grain, policy_start_date)::DATE AS period,
           count(policy_id) AS policy_count,
           sum(annual_premium_amount)::DECIMAL(28, 2) AS total_annual_premium,
           sum(total_settlement_paid)::DECIMAL(28, 2) AS total_settlement_amount
    FROM ${fct_policy_summary}, grains GROUP BY ALL
), claims AS (
    SELECT grain, date_trunc(grain, claim_date)::DATE AS period, count(claim_id) AS claim_count
    FROM ${fct_claims}, grains GROUP BY ALL
)
SELECT ifnull(p.grain, c.grain) AS grain, ifnull(p.period, c.period) AS metric_time, policy_count,
       total_annual_premium, total_settlement_amount,
       total_settlement_amount / nullif(total_annual_premium, 0) AS loss_ratio, claim_count
FROM policies AS p FULL JOIN claims AS c
    ON p.grain = c.grain AND p.period IS NOT DISTINCT FROM c.period
