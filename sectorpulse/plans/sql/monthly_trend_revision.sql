SELECT state, 2020 AS year, DATE '2020-07-01' AS monthyear, actor1type1code,
    count(DISTINCT globaleventid) AS event_counts,
    sum(score) AS goldsteinscale_norm_sum,
    sum(avg_confidence) AS confidence_sum
FROM sector_records
JOIN (
    SELECT globaleventid, avg(confidence) AS avg_confidence
    FROM mention_records
    WHERE era = 'recent' AND seen_at >= DATE '2020-07-01'
    GROUP BY globaleventid
) USING (globaleventid)
WHERE era = 'recent' AND date_trunc('month', day) = DATE '2020-07-01'
GROUP BY state, actor1type1code
