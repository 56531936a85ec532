SELECT year(seen_at)::INT AS year, month(seen_at)::INT AS month, day(seen_at)::INT AS day,
    hour(seen_at)::INT AS hour, minute(seen_at)::INT AS minute,
    count(*) AS row_count, count(DISTINCT globaleventid) AS events, sum(confidence)::BIGINT AS confidence_total
FROM mention_records
WHERE file_path LIKE 'recent/mentions/%' AND seen_at IS NOT NULL
GROUP BY ALL
