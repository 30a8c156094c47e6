-- Every delivered line. `fields` holds the unquoted fields of a loaded record, else null.
WITH headers(feed, header) AS (
    VALUES ('customers', 'customer_id,customer_name,state,age,customer_segment'),
           ('policies', 'policy_id,customer_id,policy_number,policy_type,coverage_amount,'
                        || 'annual_premium,policy_start_date,policy_status'),
           ('claims', 'claim_id,policy_id,claim_number,claim_date,claim_category,claim_amount,'
                      || 'claim_status,settlement_date,settlement_amount,days_to_settlement'),
           ('transactions', 'transaction_id,policy_id,transaction_date,transaction_type,'
                            || 'transaction_amount,transaction_status')
), lines AS (
    SELECT *,
           bool_or(line_no = 1 AND line_text IS NOT DISTINCT FROM header)
               OVER (PARTITION BY feed, file_id) AS accepted,
           line_no <> 1 AND line_text <> '' AS is_record,
           regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1) AS pieces
    FROM extract_lines LEFT JOIN headers USING (feed)
)
SELECT feed, file_id, accepted, is_record,
       CASE WHEN accepted AND is_record
                 AND NOT regexp_matches(line_text, '[\r\n]')
                 AND array_to_string(pieces, ',') = line_text
                 AND len(pieces) = len(string_split(header, ','))
            THEN [nullif(if(p LIKE '"%', replace(p[2:-2], '""', '"'), p), '') FOR p IN pieces]
       END AS fields
FROM lines
