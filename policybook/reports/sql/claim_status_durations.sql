WITH stays AS (
    SELECT *
    FROM (SELECT DISTINCT * FROM claim_updates
          WHERE change_type <> 'delete' AND claim_status IS NOT NULL)
    QUALIFY claim_status IS DISTINCT FROM
            lag(claim_status) OVER (PARTITION BY claim_id ORDER BY changed_at, update_id)
), steps AS (
    SELECT claim_id, claim_status AS from_status, lead(claim_status) OVER in_order AS to_status,
           date_diff('microsecond', changed_at, lead(changed_at) OVER in_order) / 3.6e9 AS hours
    FROM stays
    WINDOW in_order AS (PARTITION BY claim_id ORDER BY changed_at, update_id)
)
SELECT from_status, to_status, count(*) AS moves, count(DISTINCT claim_id) AS claims,
       avg(hours) AS avg_wait_hours, max(hours) AS max_wait_hours
FROM steps
WHERE to_status IS NOT NULL
GROUP BY ALL
