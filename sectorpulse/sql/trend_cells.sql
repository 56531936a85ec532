-- The trend table of the typed events and mentions.
SELECT state, try_cast(year AS INT) AS year, month AS monthyear, actor1type1code,
    count(DISTINCT globaleventid) AS event_counts,
    sum(score) AS goldsteinscale_norm_sum,
    sum(avg_confidence) AS confidence_sum
FROM counted_rows
WHERE regexp_full_match(year, '[0-9]{4}')
GROUP BY 1, 2, 3, 4
