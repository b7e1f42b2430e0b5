-- Every delivered line with as many fields as its header, as a map from column name to text.
WITH split AS (
    SELECT kind, file_id, line_no,
           [nullif(nullif(if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f), ''), 'NA')
            FOR f IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
    FROM (
        SELECT 'policy' AS kind, * FROM policy_file_lines
        UNION ALL SELECT 'claim', * FROM claim_file_lines
    )
), headers AS (
    SELECT kind, file_id, min(line_no) AS header_no,
           [lower(title) FOR title IN arg_min(fields, line_no)] AS titles
    FROM split
    GROUP BY 1, 2
    HAVING len(titles) = len(list_distinct(titles))
)
SELECT kind, list_sort(titles) AS titles, map_from_entries(list_zip(titles, fields, true)) AS texts
FROM split
JOIN headers USING (kind, file_id)
WHERE line_no > header_no AND len(fields) = len(titles)
