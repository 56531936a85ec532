-- The distinct events of each state, sector and month.
SELECT state, sector, month, count(DISTINCT globaleventid) AS events FROM counted_rows GROUP BY ALL
