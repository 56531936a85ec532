SELECT globaleventid, 'event_only' AS side, count(*) AS row_count, min(dateadded) AS first_seen
FROM news_events ANTI JOIN news_mentions USING (globaleventid)
WHERE globaleventid IS NOT NULL
GROUP BY globaleventid
UNION ALL
SELECT globaleventid, 'mention_only', count(*), min(mentiontimedate)
FROM news_mentions ANTI JOIN news_events USING (globaleventid)
WHERE globaleventid IS NOT NULL
GROUP BY globaleventid
