WITH gaps AS (
    SELECT *, failed_on - lag(failed_on) OVER (PARTITION BY policy_id ORDER BY failed_on) AS gap
    FROM ${payment_failures}
), numbered AS (
    SELECT *, count(*) FILTER (gap > 14) OVER (PARTITION BY policy_id ORDER BY failed_on) AS episode
    FROM gaps
)
SELECT policy_id, min(failed_on) AS first_failure, max(failed_on) AS last_failure,
       count(*) AS failed_payments,
       ifnull(sum(transaction_amount), 0)::DECIMAL(28, 2) AS failed_amount
FROM numbered
GROUP BY policy_id, episode
HAVING count(*) >= 2
