SELECT month, source, count(*) AS mentions, (sum(count(*)) OVER (PARTITION BY month))::BIGINT AS month_mentions
FROM (SELECT date_trunc('month', seen_at)::DATE AS month, source FROM timed_mentions)
WHERE month IS NOT NULL AND source IS NOT NULL
GROUP BY month, source
QUALIFY 100 * mentions >= month_mentions
