SELECT state, sector, (row_number() OVER (PARTITION BY state, sector ORDER BY events DESC, actor))::INT AS position,
    actor, events, mean_score
FROM (
    SELECT state, sector, upper(trim(actor1name, ' ')) AS actor,
        count(DISTINCT globaleventid) AS events, avg(score) AS mean_score
    FROM sector_rows
    WHERE globaleventid IS NOT NULL AND actor <> ''
    GROUP BY ALL
)
QUALIFY position <= 10
