WITH starts AS (
    SELECT *, year(started_on)::INTEGER AS start_year,
           count(*) OVER (PARTITION BY year(started_on)) AS cohort_policies
    FROM (SELECT policy_id, min(policy_start_date) AS started_on
          FROM raw_policies WHERE policy_id IS NOT NULL GROUP BY ALL)
)
SELECT start_year, ((transaction_date - started_on) // 365)::INTEGER AS policy_year,
       cohort_policies, count(DISTINCT policy_id) AS paying_policies,
       paying_policies / cohort_policies AS retention,
       ifnull(sum(transaction_amount), 0)::DECIMAL(28, 2) AS premium_paid
FROM raw_transactions JOIN starts USING (policy_id)
WHERE transaction_type = 'Premium Payment' AND transaction_status = 'Completed'
  AND transaction_date >= started_on
GROUP BY start_year, policy_year, cohort_policies
