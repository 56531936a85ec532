SELECT globaleventid, count(*) AS mention_count, avg(confidence) AS avg_confidence, max(seen_at) AS last_mention
FROM timed_mentions
WHERE globaleventid IS NOT NULL
GROUP BY globaleventid
