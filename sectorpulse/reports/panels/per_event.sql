-- A sector's impact and confidence per event in one state.
SELECT monthyear AS time,
    goldsteinscale_norm_sum / NULLIF(event_counts, 0) AS impact,
    confidence_sum / NULLIF(event_counts, 0) AS confidence,
    RTRIM(state) AS metric
FROM sector_trends
WHERE RTRIM(state) = :state AND actor1type1code = :sector AND monthyear BETWEEN :first_day AND :last_day
ORDER BY 1
