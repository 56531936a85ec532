WITH judged AS (
    SELECT CASE
        WHEN actor1geo_countrycode IS DISTINCT FROM 'US' THEN 1
        WHEN coalesce(actor1code, 'null') = 'null' THEN 2
        WHEN coalesce(actor1type1code, '')
            NOT IN ('COP', 'GOV', 'AGR', 'BUS', 'DEV', 'EDU', 'ENV', 'HLH', 'MED', 'NGO') THEN 3
        WHEN coalesce(length(actor1geo_adm1code), 0) < 3 THEN 4
        WHEN mention_count IS NULL THEN 5
        WHEN NOT coalesce(regexp_full_match(year || '/' || monthyear, '[0-9]{4}/[0-9]{4}(0[1-9]|1[0-2])'), false) THEN 6
        ELSE 7
    END AS reached
    FROM news_events LEFT JOIN mention_totals USING (globaleventid)
)
SELECT stage, outcome, count(*) FILTER (reached = stage) AS event_rows, count(reached) AS rows_reaching
FROM (
    VALUES (1, 'not_us'), (2, 'no_actor'), (3, 'other_sector'), (4, 'no_state'), (5, 'no_mention'),
        (6, 'bad_period'), (7, 'kept')
) AS stages(stage, outcome)
LEFT JOIN judged ON reached >= stage
GROUP BY stage, outcome
