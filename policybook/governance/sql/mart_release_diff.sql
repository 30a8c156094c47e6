WITH new_policies AS ${updated_policies}, new_claims AS ${claims_upsert},
both_builds AS (
    SELECT *, true AS is_old FROM ${mart_rows}
    UNION ALL
    SELECT *, false
    FROM (WITH raw_policies AS (FROM new_policies), raw_claims AS (FROM new_claims)
          FROM ${mart_rows})
), compared AS (
    SELECT table_name, key_value,
           ifnull(list(content::VARCHAR ORDER BY content::VARCHAR) FILTER (is_old), []) AS before,
           ifnull(list(content::VARCHAR ORDER BY content::VARCHAR) FILTER (NOT is_old), []) AS after
    FROM both_builds
    GROUP BY ALL
)
SELECT table_name, key_value,
       CASE WHEN len(before) = 0 THEN 'added' WHEN len(after) = 0 THEN 'removed'
            ELSE 'changed' END AS difference,
       len(before) AS old_rows, len(after) AS new_rows,
       if(difference = 'changed', ifnull(array_to_string(
           [name FOR name IN json_keys(before[1])
            IF list_sort(list_distinct([json_extract(one, name)::VARCHAR FOR one IN before]))
               <> list_sort(list_distinct([json_extract(one, name)::VARCHAR FOR one IN after]))],
           ','), ''), NULL) AS changed_columns
FROM compared
WHERE before <> after
