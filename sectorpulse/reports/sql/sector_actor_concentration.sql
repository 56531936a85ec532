WITH shares AS (
    SELECT state, sector, year(month) AS year, count(DISTINCT globaleventid) AS own_events,
        own_events / sum(own_events) OVER (PARTITION BY state, sector, year(month)) AS share
    FROM sector_rows
    WHERE globaleventid IS NOT NULL AND month IS NOT NULL AND trim(actor1name, ' ') <> ''
    GROUP BY state, sector, year(month), upper(trim(actor1name, ' '))
)
SELECT state, sector, year, count(*) AS actors, sum(own_events)::BIGINT AS events,
    100 * max(share) AS leader_percent, 1 / sum(share * share) AS effective_actors
FROM shares
GROUP BY ALL
