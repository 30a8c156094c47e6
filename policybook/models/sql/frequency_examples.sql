SELECT policy_id,
       CASE WHEN year(policy_start_date) < 2023 THEN 'train'
            WHEN year(policy_start_date) < 2025 THEN 'test' ELSE 'score' END AS split,
       (SELECT count(*) FROM raw_claims AS c
        WHERE c.policy_id = p.policy_id AND claim_date - policy_start_date BETWEEN 0 AND 364)
           AS first_year_claims
FROM raw_policies AS p
QUALIFY count(policy_id) OVER (PARTITION BY policy_id) = 1 AND policy_start_date IS NOT NULL
