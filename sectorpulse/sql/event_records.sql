-- The well-formed event lines, with their fields as the list f.
SELECT file_path, line_no, f, f[1] AS globaleventid,
    CASE WHEN regexp_full_match(f[2], '[0-9]{8}') THEN try_strptime(f[2], '%Y%m%d')::DATE END AS day,
    CASE WHEN file_path LIKE 'history/events/%.export.csv' THEN 'old' WHEN file_path LIKE 'recent/%' THEN 'recent' END
        AS era,
    left(string_split(file_path, '/')[-1], 6) AS published
FROM (SELECT *, [nullif(field, '') FOR field IN string_split(line_text, chr(9))] AS f FROM event_lines)
WHERE len(f) IN (58, 61) AND (f[31] IS NULL OR regexp_full_match(f[31], '-?[0-9]+(\.[0-9]+)?'))
