SELECT state, month, sector, count(DISTINCT globaleventid) AS events,
    sum(score) / events AS impact, sum(avg_confidence) / events AS confidence
FROM counted_rows
GROUP BY state, month, sector
