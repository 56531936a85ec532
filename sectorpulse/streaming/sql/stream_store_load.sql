SELECT kind, day, count(*) AS row_count, count(DISTINCT globaleventid) AS events
FROM (
    SELECT 'events' AS kind, day, era, globaleventid FROM event_records
    UNION ALL
    SELECT 'mentions', seen_at::DATE, era, globaleventid FROM mention_records
)
WHERE era = 'recent' AND day IS NOT NULL
GROUP BY kind, day
