SELECT kind, date_trunc('month', day)::DATE AS month,
    count(*) FILTER (era = 'old') AS old_rows, count(*) FILTER (era = 'recent') AS recent_rows,
    count(*) AS combined_rows, count(DISTINCT globaleventid) AS distinct_ids,
    count(DISTINCT globaleventid) FILTER (era = 'old') + count(DISTINCT globaleventid) FILTER (era = 'recent')
        - distinct_ids AS shared_ids
FROM (
    SELECT 'events' AS kind, day, era, globaleventid FROM event_records
    UNION ALL
    SELECT 'mentions', seen_at::DATE, era, globaleventid FROM mention_records
)
WHERE era IS NOT NULL
GROUP BY 1, 2
