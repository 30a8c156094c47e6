-- Each loaded record's fields read as every type; null where a field cannot be read as that type.
WITH records AS (
    SELECT feed, fields,
           [if(regexp_full_match(f, '-?[0-9]+(\.[0-9]+)?'), f, NULL) FOR f IN fields] AS numbers
    FROM ${judged_lines}
    WHERE fields IS NOT NULL
)
SELECT feed, fields AS texts,
       [TRY_CAST(if(contains(n, '.'), NULL, n) AS BIGINT) FOR n IN numbers] AS ids,
       [TRY_CAST(round(TRY_CAST(regexp_extract(n, '^[^.]+(\..{1,3})?') AS DECIMAL(37, 3)), 2)
                 AS DECIMAL(18, 2)) FOR n IN numbers] AS amounts,
       [TRY_CAST(TRY_CAST(split_part(n, '.', 1) AS HUGEINT)
                 + if(regexp_matches(n, '\.[5-9]') AND NOT regexp_matches(n, '[02468]\.50*$'),
                      if(n LIKE '-%', -1, 1), 0) AS INTEGER) FOR n IN numbers] AS counts,
       [TRY_CAST(if(regexp_full_match(f, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND f >= '0001', f, NULL)
                 AS DATE) FOR f IN fields] AS days
FROM records
