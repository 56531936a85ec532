SELECT state, year,
    (row_number() OVER (PARTITION BY state, year ORDER BY round(score_sum, 6) DESC, sector))::INT AS position,
    sector, events, score_sum
FROM (
    SELECT state, year(month)::INT AS year, sector, count(DISTINCT globaleventid) AS events, sum(score) AS score_sum
    FROM counted_rows
    GROUP BY 1, 2, 3
)
WHERE score_sum IS NOT NULL
QUALIFY position <= 3
