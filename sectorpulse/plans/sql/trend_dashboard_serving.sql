WITH cells AS (
    SELECT month, sector, count(DISTINCT globaleventid) AS events, sum(score) AS score, sum(avg_confidence) AS trust,
        sum(sum(score)) OVER (PARTITION BY month) AS all_score,
        sum(sum(avg_confidence)) OVER (PARTITION BY month) AS all_trust
    FROM counted_rows
    WHERE state = 'CA' AND month BETWEEN DATE '2019-01-01' AND DATE '2020-12-31'
    GROUP BY month, sector
)
SELECT 'share' AS panel, month AS time, 100 * score / nullif(all_score, 0) AS impact,
    100 * trust / nullif(all_trust, 0) AS confidence, 'CA' AS metric
FROM cells WHERE sector = 'GOV'
UNION ALL
SELECT 'per_event', month, score / events, trust / events, 'CA' FROM cells WHERE sector = 'GOV'
