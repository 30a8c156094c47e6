SELECT feed, file_id, accepted,
       count(fields) AS loaded_rows,
       count(*) FILTER (is_record AND fields IS NULL) AS rejected_rows,
       ifnull(sum(len(fields) - list_count(fields)), 0)::BIGINT AS null_fields
FROM ${judged_lines}
GROUP BY ALL
