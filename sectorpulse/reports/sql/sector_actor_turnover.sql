WITH histories AS (
    SELECT state, sector, list(DISTINCT month) AS months
    FROM sector_rows
    WHERE globaleventid IS NOT NULL AND month IS NOT NULL AND trim(actor1name, ' ') <> ''
    GROUP BY state, sector, upper(trim(actor1name, ' '))
), judged AS (
    SELECT state, sector, month, month = list_min(months) AS is_new,
        list_contains(months, (month - INTERVAL 1 MONTH)::DATE) AS continues
    FROM (SELECT *, unnest(months) AS month FROM histories)
)
SELECT state, sector, month, count(*) AS actors,
    count(*) FILTER (is_new) AS new_actors,
    count(*) FILTER (continues) AS continuing_actors,
    count(*) FILTER (NOT is_new AND NOT continues) AS returning_actors
FROM judged
GROUP BY ALL
