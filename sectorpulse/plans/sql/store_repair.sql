WITH due AS (
    SELECT 'events' AS kind, file_path, line_no, line_text, coalesce(strftime(day, '%Y%m%d'), 'quarantine') AS place
    FROM event_lines LEFT JOIN event_records USING (file_path, line_no) WHERE file_path LIKE 'recent/%'
    UNION
    SELECT 'mentions', file_path, line_no, line_text, coalesce(strftime(seen_at, '%Y%m%d'), 'quarantine')
    FROM mention_lines LEFT JOIN mention_records USING (file_path, line_no) WHERE file_path LIKE 'recent/%'
), held AS (
    SELECT 'events' AS kind, file_path, line_no, line_text, place FROM stored_events
    UNION ALL
    SELECT 'mentions', file_path, line_no, line_text, place FROM stored_mentions
), mended AS (
    SELECT * FROM due UNION ALL SELECT * FROM held ANTI JOIN due USING (kind, file_path)
)
SELECT kind, place,
    count(*) FILTER (step = 'before') AS rows_before, count(*) FILTER (step = 'removed') AS rows_removed,
    count(*) FILTER (step = 'added') AS rows_added, count(*) FILTER (step = 'after') AS rows_after
FROM (
    SELECT *, 'before' AS step FROM held
    UNION ALL SELECT *, 'removed' FROM (FROM held EXCEPT ALL FROM mended)
    UNION ALL SELECT *, 'added' FROM (FROM mended EXCEPT ALL FROM held)
    UNION ALL SELECT *, 'after' FROM mended
)
GROUP BY kind, place
