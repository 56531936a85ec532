SELECT substr(actor1geo_adm1code, 3, 2) AS state, try_cast(year AS INT) AS year,
    try_strptime(monthyear, '%Y%m')::DATE AS monthyear, actor1type1code,
    count(*) AS event_counts,
    sum((goldsteinscale + 10) * 5) AS goldsteinscale_norm_sum,
    sum(avg_confidence) AS confidence_sum
FROM latest_rows e
JOIN (
    SELECT globaleventid, avg(best) AS avg_confidence
    FROM (
        SELECT globaleventid, max(confidence) AS best
        FROM news_mentions
        WHERE mentionidentifier <> ''
        GROUP BY globaleventid, mentionidentifier
    )
    GROUP BY globaleventid
) USING (globaleventid)
WHERE actor1geo_countrycode = 'US' AND actor1code <> 'null' AND length(actor1geo_adm1code) > 2
    AND actor1type1code IN ('COP', 'GOV', 'AGR', 'BUS', 'DEV', 'EDU', 'ENV', 'HLH', 'MED', 'NGO')
    AND regexp_full_match(e.year, '[0-9]{4}') AND regexp_full_match(e.monthyear, '[0-9]{4}(0[1-9]|1[0-2])')
GROUP BY 1, 2, 3, 4
