WITH landed AS (
    SELECT 'events' AS kind, file_path, day IS NOT NULL AS loadable
    FROM event_lines LEFT JOIN event_records USING (file_path, line_no)
    UNION ALL
    SELECT 'mentions', file_path, seen_at IS NOT NULL
    FROM mention_lines LEFT JOIN mention_records USING (file_path, line_no)
)
SELECT kind, file_path, count(*) AS landed, count(*) FILTER (loadable) AS stored,
    count(*) FILTER (NOT loadable) AS quarantined, 0::BIGINT AS lost, 0::BIGINT AS surplus
FROM landed
WHERE regexp_full_match(file_path, 'recent/(.*/)?202007[^/]*')
GROUP BY ALL
