SELECT sector, floor(latitude)::INT AS cell_lat, floor(longitude)::INT AS cell_long,
    count(DISTINCT globaleventid) AS events, avg(score) AS mean_score
FROM (
    SELECT *,
        CASE WHEN regexp_full_match(actor1geo_lat, '-?[0-9]+(\.[0-9]+)?') THEN actor1geo_lat::DOUBLE END AS latitude,
        CASE WHEN regexp_full_match(actor1geo_long, '-?[0-9]+(\.[0-9]+)?') THEN actor1geo_long::DOUBLE END AS longitude
    FROM sector_rows
)
WHERE globaleventid IS NOT NULL AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
GROUP BY ALL
