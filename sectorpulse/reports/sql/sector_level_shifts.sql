WITH splits AS (
    SELECT state, sector, cut.month AS shift_month,
        avg(point.events) FILTER (point.x < cut.x) AS mean_before,
        avg(point.events) FILTER (point.x >= cut.x) AS mean_after,
        regr_r2(point.events, (point.x >= cut.x)::INT) AS explained
    FROM two_year_series cut JOIN two_year_series point USING (state, sector)
    WHERE cut.x BETWEEN 3 AND 21
    GROUP BY ALL
    HAVING min(point.events) < max(point.events)
)
SELECT * FROM splits
WHERE round(explained, 6) >= 0.5
QUALIFY row_number() OVER (PARTITION BY state, sector ORDER BY round(explained, 6) DESC, shift_month) = 1
