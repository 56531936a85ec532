-- Wrapping a value in a list makes a null count as one more value.
SELECT globaleventid, count(*) AS deliveries, min(dateadded) AS first_added, max(dateadded) AS last_added,
    count(DISTINCT [goldsteinscale]) > 1 AS score_changed,
    count(DISTINCT [actor1type1code]) > 1 AS sector_changed,
    count(DISTINCT [actor1geo_adm1code]) > 1 AS place_changed,
    count(DISTINCT [monthyear]) > 1 AS month_changed
FROM news_events
WHERE globaleventid IS NOT NULL
GROUP BY globaleventid
HAVING score_changed OR sector_changed OR place_changed OR month_changed
