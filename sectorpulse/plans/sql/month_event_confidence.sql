SELECT globaleventid, count(*) AS mention_count, avg(confidence) AS avg_confidence
FROM timed_mentions
WHERE date_trunc('month', seen_at) = DATE '2020-07-01'
GROUP BY globaleventid
