SELECT state, month, sector, count(*) AS pairs,
    coalesce(sum(confidence) FILTER (score IS NOT NULL), 0)::BIGINT AS weight,
    sum(confidence * score) / nullif(weight, 0) AS weighted_impact
FROM counted_rows JOIN news_mentions USING (globaleventid)
GROUP BY state, month, sector
