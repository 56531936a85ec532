SELECT kind, file_path, line_no,
    CASE
        WHEN line_text = '' THEN 'blank'
        WHEN NOT list_contains(widths, len(f)) THEN 'field_count'
        WHEN kind = 'events' AND NOT regexp_full_match(f[31], '(-?[0-9]+(\.[0-9]+)?)?') THEN 'bad_number'
        WHEN kind = 'mentions' AND NOT regexp_full_match(f[12], '(-?[0-9]{1,9})?') THEN 'bad_number'
        WHEN kind = 'events' AND (NOT regexp_full_match(f[2], '[0-9]{8}') OR try_strptime(f[2], '%Y%m%d') IS NULL)
            THEN 'bad_date'
        WHEN kind = 'mentions'
            AND (NOT regexp_full_match(f[3], '[0-9]{14}') OR try_strptime(f[3], '%Y%m%d%H%M%S') IS NULL)
            THEN 'bad_date'
    END AS reason,
    len(f)::INT AS field_count, line_text
FROM (
    SELECT 'events' AS kind, [58, 61] AS widths, *, string_split(line_text, chr(9)) AS f FROM event_lines
    UNION ALL
    SELECT 'mentions', [16], *, string_split(line_text, chr(9)) FROM mention_lines
)
WHERE reason IS NOT NULL
