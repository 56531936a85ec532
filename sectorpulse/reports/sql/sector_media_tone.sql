SELECT state, sector, date_trunc('month', seen_at)::DATE AS month, count(*) AS mentions, count(tone) AS toned,
    count(*) FILTER (tone < 0) AS negative, if(abs(avg(tone)) < 1e-9, 0, avg(tone)) AS mean_tone
FROM (
    SELECT *, CASE WHEN regexp_full_match(mentiondoctone, '-?[0-9]+(\.[0-9]+)?') THEN mentiondoctone::DOUBLE END AS tone
    FROM timed_mentions
)
JOIN (SELECT DISTINCT globaleventid, state, sector FROM sector_rows) USING (globaleventid)
WHERE seen_at IS NOT NULL
GROUP BY 1, 2, 3
