SELECT state, 2020 AS year, monthyear, actor1type1code,
    count(DISTINCT globaleventid) AS event_counts,
    sum(score) AS goldsteinscale_norm_sum,
    sum(avg_confidence) AS confidence_sum
FROM monthly_loads
WHERE scope = 'own' AND monthyear = DATE '2020-07-01'
GROUP BY ALL
