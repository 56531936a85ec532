SELECT state, sector, year, count(DISTINCT globaleventid) AS events, count(*) AS event_rows,
    sum(score) AS score_sum, avg(score) AS mean_score
FROM (SELECT * REPLACE (year(month)::INT AS year) FROM counted_rows)
GROUP BY CUBE (state, sector, year)
HAVING count(*) > 0
