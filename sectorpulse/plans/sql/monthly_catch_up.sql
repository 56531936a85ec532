SELECT state, year(monthyear)::INT AS year, monthyear, actor1type1code,
    count(DISTINCT globaleventid) AS event_counts,
    sum(score) AS goldsteinscale_norm_sum,
    sum(avg_confidence) AS confidence_sum
FROM monthly_loads
WHERE scope = 'cumulative' AND strftime(monthyear, '%Y%m') IN (
    SELECT left(string_split(file_path, '/')[-1], 6)
    FROM (SELECT file_path FROM event_lines UNION SELECT file_path FROM mention_lines)
    WHERE file_path LIKE 'recent/%'
)
GROUP BY ALL
