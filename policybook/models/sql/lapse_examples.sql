SELECT policy_id, if(day(policy_start_date) <= 9, 'test', 'train') AS split,
       EXISTS (SELECT 1 FROM policy_updates AS u
               WHERE u.policy_id = p.policy_id AND year(changed_at) >= 2026
                 AND u.policy_status = 'Lapsed') AS lapsed
FROM raw_policies AS p
QUALIFY count(policy_id) OVER (PARTITION BY policy_id) = 1 AND policy_status = 'Active'
