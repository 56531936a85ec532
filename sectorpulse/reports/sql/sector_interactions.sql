SELECT state, sector, actor2type1code AS partner, count(DISTINCT globaleventid) AS events,
    count(DISTINCT globaleventid) FILTER (quadclass IN ('1', '2')) AS cooperative,
    count(DISTINCT globaleventid) FILTER (quadclass IN ('3', '4')) AS hostile,
    avg(score) AS mean_score
FROM sector_rows
WHERE globaleventid IS NOT NULL
GROUP BY ALL
