SELECT c.state, c.sector, c.month, c.events,
    coalesce(m.events, 0) AS prev_month_events, coalesce(y.events, 0) AS prev_year_events,
    100 * (c.events - m.events) / m.events AS mom_percent, 100 * (c.events - y.events) / y.events AS yoy_percent
FROM monthly_counts c
LEFT JOIN monthly_counts m ON m.state = c.state AND m.sector = c.sector AND m.month = c.month - INTERVAL 1 MONTH
LEFT JOIN monthly_counts y ON y.state = c.state AND y.sector = c.sector AND y.month = c.month - INTERVAL 12 MONTH
