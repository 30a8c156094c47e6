WITH held AS (
    SELECT *, count(*) OVER (PARTITION BY policy_type) AS holders
    FROM (SELECT DISTINCT customer_id, policy_type FROM raw_policies
          WHERE policy_status = 'Active' AND customer_id IS NOT NULL AND policy_type IS NOT NULL)
)
SELECT a.policy_type, b.policy_type AS other_type, count(*) AS both_customers,
       a.holders AS type_customers, count(*) / a.holders AS attach_rate,
       count(*) / a.holders / (b.holders / (SELECT count(DISTINCT customer_id) FROM held)) AS lift
FROM held AS a JOIN held AS b ON a.customer_id = b.customer_id AND a.policy_type <> b.policy_type
GROUP BY a.policy_type, b.policy_type, a.holders, b.holders
