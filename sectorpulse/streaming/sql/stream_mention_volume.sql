SELECT time_bucket(INTERVAL 15 MINUTE, seen_at) - to_minutes(15 * back) AS window_start,
    window_start + INTERVAL 1 HOUR AS window_end,
    count(*) AS mentions, count(mentiondoctranslationinfo) AS translated, avg(confidence) AS avg_confidence
FROM (SELECT *, unnest([0, 1, 2, 3]) AS back FROM timed_mentions)
WHERE seen_at IS NOT NULL
GROUP BY window_start
