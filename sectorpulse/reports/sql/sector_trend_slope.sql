SELECT state, sector, mean_events, if(abs(slope) < 1e-9, 0, slope) AS slope,
    if(abs(intercept) < 1e-9, 0, intercept) AS intercept, if(r_squared < 1e-9, 0, r_squared) AS r_squared
FROM (
    SELECT state, sector, avg(events) AS mean_events, regr_slope(events, x) AS slope,
        regr_intercept(events, x) AS intercept,
        CASE WHEN min(events) < max(events) THEN corr(events, x) ** 2 END AS r_squared
    FROM two_year_series
    GROUP BY state, sector
)
