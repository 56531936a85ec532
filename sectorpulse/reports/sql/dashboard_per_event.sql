SELECT monthyear AS time, goldsteinscale_norm_sum / nullif(event_counts, 0) AS impact,
    confidence_sum / nullif(event_counts, 0) AS confidence, 'CA' AS metric
FROM published_trends
WHERE rtrim(state, ' ') = 'CA' AND actor1type1code = 'BUS' AND monthyear BETWEEN DATE '2018-01-01' AND DATE '2018-12-31'
