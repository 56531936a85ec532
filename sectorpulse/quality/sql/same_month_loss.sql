SELECT state, month, sector,
    count(DISTINCT globaleventid) AS events_all,
    count(DISTINCT globaleventid) FILTER (date_trunc('month', seen_at) = month) AS events_same_month,
    count(*) AS mentions_all,
    count(*) FILTER (date_trunc('month', seen_at) = month) AS mentions_same_month,
    100 * (events_all - events_same_month) / events_all AS lost_percent
FROM (SELECT DISTINCT globaleventid, state, month, sector FROM counted_rows) JOIN timed_mentions USING (globaleventid)
GROUP BY state, month, sector
