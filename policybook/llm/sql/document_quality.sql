WITH split AS (
    SELECT doc_id, source AS host, ifnull(text, '') AS content,
           regexp_extract_all(content, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(content, chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), windows AS (
    SELECT doc_id, position, word, lead(word) OVER text_order AS second,
           lead(word, 2) OVER text_order AS third
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS position
          FROM split)
    WINDOW text_order AS (PARTITION BY doc_id ORDER BY position)
    QUALIFY third IS NOT NULL
), repeats AS (
    SELECT doc_id, count(DISTINCT covered) AS n
    FROM (SELECT doc_id, unnest(range(position, position + 3)) AS covered
          FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, word, second, third) > 1))
    GROUP BY doc_id
), counts AS (
    SELECT doc_id, len(words) AS n_words,
           length(regexp_replace(content, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(content, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines, ifnull(n, 0) AS n_repeat_words,
           n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed, host
    FROM split LEFT JOIN repeats USING (doc_id)
), hosts AS (
    SELECT host, count(*) AS size, count_if(base_failed) AS failures, failures / size AS rate
    FROM counts WHERE host IS NOT NULL GROUP BY host
), moments AS (
    SELECT *, avg(rate) OVER () AS mean, avg(1 / size) OVER () AS sampling,
           (var_samp(rate) OVER () / nullif(mean * (1 - mean), 0) - sampling)
               / nullif(1 - sampling, 0) AS true_share
    FROM hosts
), shrunk AS (
    SELECT host,
           CASE WHEN true_share IS NULL THEN 2 WHEN true_share <= 0 THEN 1e6
                ELSE least(greatest(1 / true_share - 1, 2), 1e6) END AS strength,
           (failures + mean * strength) / (size + strength) AS host_failure_rate
    FROM moments
)
SELECT counts.* EXCLUDE (host), NOT base_failed AND ifnull(host_failure_rate, 0) <= 0.5 AS kept,
       host, host_failure_rate, ifnull(host_failure_rate, 0) > 0.5 AS host_rejected
FROM counts LEFT JOIN shrunk USING (host)
