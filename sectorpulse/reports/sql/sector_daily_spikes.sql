WITH daily AS (
    SELECT state, sector, count(DISTINCT globaleventid) AS events,
        CASE WHEN regexp_full_match(sqldate, '[0-9]{8}') THEN try_strptime(sqldate, '%Y%m%d')::DATE END AS day
    FROM sector_rows
    GROUP BY ALL
)
SELECT d.state, d.sector, d.day, d.events, coalesce(sum(p.events), 0) / 28 AS baseline
FROM daily d LEFT JOIN daily p ON p.state = d.state AND p.sector = d.sector AND p.day BETWEEN d.day - 28 AND d.day - 1
WHERE d.day IS NOT NULL
GROUP BY d.state, d.sector, d.day, d.events
HAVING d.events >= 3 AND d.events > 4 * baseline
