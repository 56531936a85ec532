WITH RECURSIVE links AS (
    SELECT upper(trim(actor1name, ' ')) AS source, upper(trim(actor2name, ' ')) AS target,
        count(DISTINCT globaleventid) AS weight
    FROM sector_rows
    WHERE globaleventid IS NOT NULL AND source <> '' AND target <> '' AND source <> target
    GROUP BY ALL
), actors AS (
    SELECT actor, sum(received)::BIGINT AS in_weight, sum(sent)::BIGINT AS out_weight, count(*) OVER () AS n
    FROM (
        SELECT source AS actor, 0 AS received, weight AS sent FROM links UNION ALL SELECT target, weight, 0 FROM links
    )
    GROUP BY actor
), routes AS (
    -- The empty route from each actor to itself keeps those who receive nothing in the result.
    SELECT source, target, weight / out_weight AS share, false AS stranded, n FROM links JOIN actors ON actor = source
    UNION ALL
    SELECT actor, actor, 0, out_weight = 0, n FROM actors
), ranks AS (
    SELECT 0 AS step, actor, 1 / n AS influence FROM actors
    UNION ALL
    SELECT step + 1, target,
        0.15 / n + 0.85 * (sum(influence * share) + sum(sum(if(stranded, influence, 0))) OVER () / n)
    FROM ranks JOIN routes ON actor = source
    WHERE step < 20
    GROUP BY step, target, n
)
SELECT actor, influence, in_weight, out_weight FROM ranks JOIN actors USING (actor) WHERE step = 20
