SELECT year(r.day)::INT AS year, month(r.day)::INT AS month, day(r.day)::INT AS day, count(*) AS row_count,
    count(DISTINCT globaleventid) AS events, count(DISTINCT file_path) AS source_files, count(f[31]) AS scored_rows
FROM event_records r
WHERE file_path LIKE 'recent/events/%' AND r.day IS NOT NULL
GROUP BY r.day
