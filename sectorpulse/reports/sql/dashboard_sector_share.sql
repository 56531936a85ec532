SELECT monthyear AS time,
    100 * goldsteinscale_norm_sum / nullif(sum(goldsteinscale_norm_sum) OVER (PARTITION BY monthyear), 0) AS impact,
    100 * confidence_sum / nullif(sum(confidence_sum) OVER (PARTITION BY monthyear), 0) AS confidence,
    'CA' AS metric
FROM published_trends
WHERE rtrim(state, ' ') = 'CA' AND monthyear BETWEEN DATE '2018-01-01' AND DATE '2018-12-31'
QUALIFY actor1type1code = 'BUS'
