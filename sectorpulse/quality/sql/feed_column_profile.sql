SELECT table_name, column_name, count(*) AS row_count, count(*) - count(value) AS null_count,
    count(DISTINCT value) AS distinct_count,
    CASE WHEN column_name NOT IN ('goldsteinscale', 'confidence') THEN count(*) FILTER (value = '') END AS empty_count,
    CASE WHEN column_name NOT IN ('goldsteinscale', 'confidence') THEN max(length(value))::INT END AS max_length
FROM (
    SELECT 'news_events' AS table_name, *
    FROM (SELECT * REPLACE (if(goldsteinscale = 0, 0, goldsteinscale)::VARCHAR AS goldsteinscale) FROM news_events)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'news_mentions', *
    FROM (SELECT * REPLACE (confidence::VARCHAR AS confidence) FROM news_mentions)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
)
GROUP BY table_name, column_name
