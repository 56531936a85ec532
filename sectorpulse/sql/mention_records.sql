-- The well-formed mention lines, with their fields as the list f.
SELECT file_path, line_no, f, f[1] AS globaleventid, try_cast(f[12] AS INT) AS confidence,
    CASE WHEN regexp_full_match(f[3], '[0-9]{14}') THEN try_strptime(f[3], '%Y%m%d%H%M%S') END AS seen_at,
    CASE WHEN file_path LIKE 'history/mentions/%.mentions.csv' THEN 'old'
        WHEN file_path LIKE 'recent/%' THEN 'recent' END AS era,
    left(string_split(file_path, '/')[-1], 6) AS published
FROM (SELECT *, [nullif(field, '') FOR field IN string_split(line_text, chr(9))] AS f FROM mention_lines)
WHERE len(f) = 16 AND (f[12] IS NULL OR regexp_full_match(f[12], '-?[0-9]{1,9}'))
