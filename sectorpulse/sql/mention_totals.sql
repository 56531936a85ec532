-- Each id's mentions and their mean confidence.
SELECT globaleventid, count(*) AS mention_count, avg(confidence) AS avg_confidence
FROM news_mentions
GROUP BY globaleventid
