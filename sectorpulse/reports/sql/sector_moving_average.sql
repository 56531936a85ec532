SELECT c.state, c.sector, c.month, c.events,
    count(DISTINCT (r.month, globaleventid)) FILTER (r.month >= c.month - INTERVAL 2 MONTH) / 3 AS events_3m,
    avg(score) FILTER (r.month >= c.month - INTERVAL 2 MONTH) AS score_3m,
    count(DISTINCT (r.month, globaleventid)) FILTER (year(r.month) = year(c.month)) AS events_ytd
FROM monthly_counts c JOIN counted_rows r ON r.state = c.state AND r.sector = c.sector AND r.month <= c.month
GROUP BY c.state, c.sector, c.month, c.events
