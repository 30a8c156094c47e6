WITH daily AS (SELECT claim_category, claim_date, count(*) AS n, sum(claim_amount) AS amount
               FROM raw_claims WHERE claim_date IS NOT NULL GROUP BY ALL),
compared AS (
    SELECT own.claim_category, own.claim_date, own.n, own.amount,
           sum(other.n) / (4 * count(DISTINCT other.claim_date > own.claim_date)) AS usual
    FROM daily AS own
    JOIN daily AS other
        ON other.claim_category IS NOT DISTINCT FROM own.claim_category
       AND dayofweek(other.claim_date) = dayofweek(own.claim_date)
       AND abs(other.claim_date - own.claim_date) BETWEEN 7 AND 28
    GROUP BY own.claim_category, own.claim_date, own.n, own.amount
), surges AS (
    SELECT *, claim_date - lag(claim_date) OVER (PARTITION BY claim_category ORDER BY claim_date)
                  AS gap
    FROM compared
    WHERE n >= 2 * usual AND n - usual > 4 * sqrt(usual + 1)
)
SELECT claim_category, min(claim_date) AS first_day, max(claim_date) AS last_day,
       sum(n)::BIGINT AS claims, sum(usual) AS usual_claims,
       ifnull(sum(amount), 0)::DECIMAL(28, 2) AS claimed_amount
FROM (SELECT *, count(*) FILTER (gap > 3) OVER (PARTITION BY claim_category ORDER BY claim_date)
                    AS event
      FROM surges)
GROUP BY claim_category, event
