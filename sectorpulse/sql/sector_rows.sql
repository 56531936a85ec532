-- The US events of the ten sectors, with their state, score and month.
SELECT *,
    substr(actor1geo_adm1code, 3, 2) AS state,
    actor1type1code AS sector,
    (goldsteinscale + 10) * 5 AS score,
    CASE WHEN regexp_full_match(monthyear, '[0-9]{6}') THEN try_strptime(monthyear, '%Y%m')::DATE END AS month
FROM news_events
WHERE actor1geo_countrycode = 'US' AND actor1code <> 'null' AND length(actor1geo_adm1code) > 2
    AND actor1type1code IN ('COP', 'GOV', 'AGR', 'BUS', 'DEV', 'EDU', 'ENV', 'HLH', 'MED', 'NGO')
