SELECT state, month, sector, sum(copies)::BIGINT AS event_rows, count(*) AS events,
    sum(total) AS score_sum, sum(mean) AS score_sum_once
FROM (
    SELECT state, month, sector, count(*) AS copies, sum(score) AS total, avg(score) AS mean
    FROM counted_rows
    GROUP BY state, month, sector, globaleventid
)
GROUP BY state, month, sector
HAVING max(copies) > 1
