SELECT state, sector, substr(actor2geo_adm1code, 3, 2) AS partner_state,
    count(DISTINCT globaleventid) AS events, avg(score) AS mean_score
FROM sector_rows
WHERE globaleventid IS NOT NULL AND actor2geo_countrycode = 'US' AND partner_state <> '' AND partner_state <> state
GROUP BY ALL
