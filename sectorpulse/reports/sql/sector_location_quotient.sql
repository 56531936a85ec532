SELECT state, year, sector, events,
    events / sum(events) OVER (PARTITION BY year, state) AS state_share,
    sum(events) OVER (PARTITION BY year, sector) / sum(events) OVER (PARTITION BY year) AS national_share,
    state_share / national_share AS quotient
FROM (
    SELECT state, year(month)::INT AS year, sector, count(DISTINCT globaleventid) AS events
    FROM counted_rows
    GROUP BY 1, 2, 3
)
