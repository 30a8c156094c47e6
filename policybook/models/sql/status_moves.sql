SELECT claim_category, claim_status AS origin, target, count(*) AS moves
FROM (SELECT *, lead(claim_status) OVER (PARTITION BY claim_id ORDER BY changed_at, update_id)
                    AS target
      FROM (SELECT DISTINCT * FROM claim_updates
            WHERE change_type <> 'delete' AND claim_status IS NOT NULL))
WHERE claim_status NOT IN ('Settled', 'Denied', target)
GROUP BY ALL
