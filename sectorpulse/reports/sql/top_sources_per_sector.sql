SELECT sector, (row_number() OVER (PARTITION BY sector ORDER BY count(*) DESC, source))::INT AS position, source,
    count(*) AS mentions, count(DISTINCT globaleventid) AS events,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY sector) AS share_percent
FROM timed_mentions JOIN (SELECT DISTINCT globaleventid, sector FROM sector_rows) USING (globaleventid)
WHERE source IS NOT NULL
GROUP BY sector, source
QUALIFY position <= 20
