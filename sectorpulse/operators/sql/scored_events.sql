SELECT globaleventid, avg_confidence, sqldate, monthyear, year, actor1code, actor1type1code, actor1geo_countrycode,
    actor1geo_adm1code, state, goldsteinscale, (goldsteinscale + 10) * 100 / 20 AS goldsteinscale_norm
FROM sector_rows JOIN mention_totals USING (globaleventid)
