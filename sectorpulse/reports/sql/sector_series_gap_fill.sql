WITH cells AS (
    SELECT state, sector, month, count(DISTINCT globaleventid) AS events, avg(score) AS mean_score
    FROM counted_rows
    GROUP BY ALL
), choices AS (
    SELECT state_code AS state, sector_code AS sector, (DATE '2019-01-01' + to_months(x::INT))::DATE AS month
    FROM state_menu, sector_menu, range(24) AS steps(x)
)
SELECT g.state, g.sector, g.month,
    coalesce(max(c.events) FILTER (c.month = g.month), 0) AS events,
    max(c.mean_score) FILTER (c.month = g.month) AS mean_score,
    arg_max(c.mean_score, c.month) FILTER (c.mean_score IS NOT NULL) AS filled_score,
    max(c.month) FILTER (c.mean_score IS NOT NULL) AS filled_from
FROM choices g LEFT JOIN cells c ON c.state = g.state AND c.sector = g.sector AND c.month <= g.month
GROUP BY g.state, g.sector, g.month
