SELECT state, month, sector,
    100 * sum(score) / nullif(sum(sum(score)) OVER (PARTITION BY state, month), 0) AS impact,
    100 * sum(avg_confidence) / nullif(sum(sum(avg_confidence)) OVER (PARTITION BY state, month), 0) AS confidence
FROM counted_rows
GROUP BY state, month, sector
