-- All 24 months of 2019 and 2020, numbered x from 0, for each state and sector with events in them.
SELECT state, sector, x, month, coalesce(events, 0) AS events
FROM (SELECT DISTINCT state, sector FROM monthly_counts WHERE year(month) IN (2019, 2020))
JOIN (SELECT x, (DATE '2019-01-01' + to_months(x::INT))::DATE AS month FROM range(24) AS steps(x)) ON true
LEFT JOIN monthly_counts USING (state, sector, month)
