SELECT state, year, monthyear, actor1type1code, event_counts::BIGINT AS event_counts, goldsteinscale_norm_sum,
    confidence_sum, count(*) OVER cell AS copies,
    count(DISTINCT (event_counts, goldsteinscale_norm_sum, confidence_sum, year)) OVER cell > 1 AS conflicting
FROM (SELECT * REPLACE (rtrim(state, ' ') AS state) FROM published_trends)
WINDOW cell AS (PARTITION BY state, monthyear, actor1type1code)
QUALIFY row_number() OVER (
    cell ORDER BY event_counts DESC NULLS LAST, goldsteinscale_norm_sum DESC NULLS LAST,
        confidence_sum DESC NULLS LAST, year DESC NULLS LAST
) = 1
