-- The most recently issued row of each event. DuckDB sorts nulls last in either direction.
SELECT * FROM news_events
WHERE globaleventid IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY globaleventid
    ORDER BY dateadded DESC, sqldate DESC, monthyear DESC, year DESC, fractiondate DESC, actor1code DESC,
        actor1name DESC, actor1countrycode DESC, actor1knowngroupcode DESC, actor1ethniccode DESC,
        actor1religion1code DESC, actor1religion2code DESC, actor1type1code DESC, actor1type2code DESC,
        actor1type3code DESC, actor2code DESC, actor2name DESC, actor2countrycode DESC, actor2knowngroupcode DESC,
        actor2ethniccode DESC, actor2religion1code DESC, actor2religion2code DESC, actor2type1code DESC,
        actor2type2code DESC, actor2type3code DESC, isrootevent DESC, eventcode DESC, eventbasecode DESC,
        eventrootcode DESC, quadclass DESC, goldsteinscale DESC, nummentions DESC, numsources DESC,
        numarticles DESC, avgtone DESC, actor1geo_type DESC, actor1geo_fullname DESC, actor1geo_countrycode DESC,
        actor1geo_adm1code DESC, actor1geo_lat DESC, actor1geo_long DESC, actor1geo_featureid DESC,
        actor2geo_type DESC, actor2geo_fullname DESC, actor2geo_countrycode DESC, actor2geo_adm1code DESC,
        actor2geo_lat DESC, actor2geo_long DESC, actor2geo_featureid DESC, actiongeo_type DESC,
        actiongeo_fullname DESC, actiongeo_countrycode DESC, actiongeo_adm1code DESC, actiongeo_lat DESC,
        actiongeo_long DESC, actiongeo_featureid DESC, sourceurl DESC
) = 1
