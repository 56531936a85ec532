SELECT state, a.sector AS sector_a, b.sector AS sector_b,
    (count(*) FILTER (a.events > 0 AND b.events > 0))::INT AS shared_months,
    CASE
        WHEN min(a.events) = max(a.events) OR min(b.events) = max(b.events) THEN NULL
        WHEN abs(corr(a.events, b.events)) < 1e-9 THEN 0
        ELSE corr(a.events, b.events)
    END AS correlation
FROM two_year_series a JOIN two_year_series b USING (state, x)
WHERE a.sector < b.sector
GROUP BY state, a.sector, b.sector
