WITH policies AS (
    SELECT policy_type, state_code, annual_premium_amount AS w, total_settlement_paid AS loss,
           sum(total_settlement_paid) OVER state / sum(annual_premium_amount) OVER state AS own
    FROM ${fct_policy_summary}
    WHERE annual_premium_amount > 0
    WINDOW state AS (PARTITION BY policy_type, state_code)
), states AS (
    SELECT policy_type, state_code, count(*) AS policy_rows, sum(w)::DECIMAL(28, 2) AS premium,
           sum(loss)::DECIMAL(28, 2) AS paid, own AS loss_ratio,
           sum(sum(loss)) OVER line / sum(sum(w)) OVER line AS line_ratio,
           sum(sum(w * (loss / w - own) ** 2)) OVER line / nullif(sum(count(*) - 1) OVER line, 0)
               AS scatter
    FROM policies
    GROUP BY policy_type, state_code, own
    WINDOW line AS (PARTITION BY policy_type)
), compared AS (
    SELECT *,
           (sum(premium * (loss_ratio - line_ratio) ** 2) OVER line
            - nullif(count(*) OVER line - 1, 0) * scatter)
           / (sum(premium) OVER line - sum(premium ** 2) OVER line / sum(premium) OVER line)
               AS spread
    FROM states
    WINDOW line AS (PARTITION BY policy_type)
)
SELECT * EXCLUDE (scatter, spread),
       if(spread > 0, premium / (premium + scatter / spread), 0) AS credibility,
       credibility * loss_ratio + (1 - credibility) * line_ratio AS credible_ratio
FROM compared
