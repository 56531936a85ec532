WITH lags AS (
    SELECT globaleventid, epoch(seen_at) - epoch(
        CASE WHEN regexp_full_match(eventtimedate, '[0-9]{14}') THEN try_strptime(eventtimedate, '%Y%m%d%H%M%S') END
    ) AS lag
    FROM timed_mentions
)
SELECT sector,
    CASE
        WHEN lag IS NULL THEN 'unknown' WHEN lag < 0 THEN 'negative' WHEN lag < 3600 THEN 'hour'
        WHEN lag < 86400 THEN 'day' WHEN lag < 7 * 86400 THEN 'week' WHEN lag < 30 * 86400 THEN 'month' ELSE 'later'
    END AS lag_band,
    count(*) AS mentions, 100 * count(*) / sum(count(*)) OVER (PARTITION BY sector) AS share_percent
FROM lags JOIN (SELECT DISTINCT globaleventid, sector FROM sector_rows) USING (globaleventid)
GROUP BY sector, lag_band
