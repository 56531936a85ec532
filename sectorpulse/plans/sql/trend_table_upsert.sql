WITH fresh AS (
    SELECT state, year(month)::INT AS year, month AS monthyear, actor1type1code,
        count(DISTINCT globaleventid) AS event_counts,
        sum(score) AS goldsteinscale_norm_sum,
        sum(avg_confidence) AS confidence_sum
    FROM counted_rows
    WHERE month >= DATE '2019-01-01'
    GROUP BY state, month, actor1type1code
), earlier AS (
    SELECT rtrim(state, ' ') AS state, year, monthyear, actor1type1code, event_counts, goldsteinscale_norm_sum,
        confidence_sum
    FROM published_trends
)
SELECT *, 'updated' AS action FROM fresh SEMI JOIN earlier USING (state, monthyear, actor1type1code)
UNION ALL
SELECT *, 'inserted' FROM fresh ANTI JOIN earlier USING (state, monthyear, actor1type1code)
UNION ALL
SELECT *, 'kept' FROM earlier ANTI JOIN fresh USING (state, monthyear, actor1type1code)
