SELECT globaleventid, sqldate, monthyear, 2020 AS year, actor1code, actor1type1code, actor1geo_countrycode,
    actor1geo_adm1code, state, goldsteinscale, (goldsteinscale + 10) * 100 / 20 AS goldsteinscale_norm
FROM sector_rows
WHERE regexp_full_match(sqldate, '202007(0[1-9]|[12][0-9]|3[01])')
