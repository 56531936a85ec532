-- A sector's percentage of its state's impact and confidence. The sector is chosen after the totals are taken.
SELECT monthyear AS time,
    100 * goldsteinscale_norm_sum / NULLIF(impact_total, 0) AS impact,
    100 * confidence_sum / NULLIF(confidence_total, 0) AS confidence,
    RTRIM(state) AS metric
FROM (
    SELECT state, monthyear, actor1type1code, goldsteinscale_norm_sum, confidence_sum,
        SUM(goldsteinscale_norm_sum) OVER (PARTITION BY monthyear) AS impact_total,
        SUM(confidence_sum) OVER (PARTITION BY monthyear) AS confidence_total
    FROM sector_trends
    WHERE RTRIM(state) = :state AND monthyear BETWEEN :first_day AND :last_day
) cells
WHERE actor1type1code = :sector
ORDER BY 1
