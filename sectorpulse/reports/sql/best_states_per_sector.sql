SELECT sector, year,
    (row_number() OVER (PARTITION BY sector, year ORDER BY round(mean_score, 6) DESC, events DESC, state))::INT
        AS position,
    state, state_label, events, mean_score
FROM (
    SELECT sector, year(month)::INT AS year, state, state_label,
        count(DISTINCT globaleventid) AS events, avg(score) AS mean_score
    FROM counted_rows JOIN state_menu ON state = state_code
    GROUP BY 1, 2, 3, 4
)
WHERE events >= 3 AND mean_score IS NOT NULL
QUALIFY position <= 5
