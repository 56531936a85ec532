WITH moments AS (
    SELECT globaleventid, seen_at, count(*) AS mentions,
        coalesce(seen_at > lag(seen_at) OVER (PARTITION BY globaleventid ORDER BY seen_at) + INTERVAL 6 HOUR, true)
            AS opens
    FROM timed_mentions
    WHERE globaleventid IS NOT NULL AND seen_at IS NOT NULL
    GROUP BY globaleventid, seen_at
)
SELECT globaleventid, min(seen_at) AS wave_start, max(seen_at) AS wave_end, sum(mentions)::BIGINT AS mentions
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY globaleventid ORDER BY seen_at) AS wave FROM moments)
GROUP BY globaleventid, wave
