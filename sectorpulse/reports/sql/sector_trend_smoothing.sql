WITH RECURSIVE smoothed AS (
    SELECT state, sector, x, month, events, events::DOUBLE AS level, 0::DOUBLE AS momentum
    FROM two_year_series
    WHERE x = 0
    UNION ALL
    SELECT n.state, n.sector, n.x, n.month, n.events, 0.5 * n.events + 0.5 * (p.level + p.momentum) AS new_level,
        0.25 * (new_level - p.level) + 0.75 * p.momentum
    FROM smoothed p JOIN two_year_series n ON n.state = p.state AND n.sector = p.sector AND n.x = p.x + 1
)
SELECT state, sector, month, events,
    if(abs(level) < 1e-9, 0, level) AS level, if(abs(momentum) < 1e-9, 0, momentum) AS momentum
FROM smoothed
