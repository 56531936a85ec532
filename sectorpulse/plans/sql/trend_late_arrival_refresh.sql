SELECT state, month, sector,
    count(DISTINCT globaleventid) AS events, sum(score) AS score_sum, sum(avg_confidence) AS confidence_sum,
    count(DISTINCT globaleventid) FILTER (early) AS events_before,
    sum(score) FILTER (early) AS score_sum_before,
    sum(early_confidence) FILTER (early) AS confidence_sum_before
FROM (
    SELECT *, dateadded < '20200701' AND early_mentions > 0 AS early
    FROM counted_rows
    LEFT JOIN (
        SELECT globaleventid, count(*) AS early_mentions, avg(confidence) AS early_confidence
        FROM news_mentions
        WHERE mentiontimedate < '20200701'
        GROUP BY globaleventid
    ) USING (globaleventid)
)
GROUP BY ALL
