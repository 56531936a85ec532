WITH rising AS (
    SELECT c.*
    FROM monthly_counts c
    LEFT JOIN monthly_counts p ON p.state = c.state AND p.sector = c.sector AND p.month = c.month - INTERVAL 1 MONTH
    WHERE c.events > coalesce(p.events, 0)
), bounds AS (
    SELECT *,
        lag(month) OVER series IS DISTINCT FROM month - INTERVAL 1 MONTH AS opens,
        lead(month) OVER series IS DISTINCT FROM month + INTERVAL 1 MONTH AS closes
    FROM rising
    WINDOW series AS (PARTITION BY state, sector ORDER BY month)
)
SELECT s.state, s.sector, s.month AS start_month, min(e.month) AS end_month,
    (date_diff('month', s.month, min(e.month)) + 1)::INT AS months,
    s.events AS start_events, arg_min(e.events, e.month) AS end_events
FROM bounds s JOIN bounds e ON s.state = e.state AND s.sector = e.sector AND e.month >= s.month
WHERE s.opens AND e.closes
GROUP BY s.state, s.sector, s.month, s.events
