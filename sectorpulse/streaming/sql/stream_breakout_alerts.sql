SELECT globaleventid, min(first_seen) AS first_mention, list(first_seen ORDER BY first_seen)[5] AS breakout_at
FROM (
    SELECT globaleventid, min(seen_at) AS first_seen
    FROM timed_mentions
    WHERE globaleventid IS NOT NULL AND seen_at IS NOT NULL AND source IS NOT NULL
    GROUP BY globaleventid, source
)
GROUP BY globaleventid
HAVING count(*) >= 5
