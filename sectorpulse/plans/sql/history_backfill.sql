SELECT state, try_cast(f[4] AS INT) AS year, try_strptime(f[3], '%Y%m')::DATE AS monthyear, actor1type1code,
    count(DISTINCT globaleventid) AS event_counts,
    sum(score) AS goldsteinscale_norm_sum,
    sum(avg_confidence) AS confidence_sum
FROM sector_records
JOIN (SELECT globaleventid, avg(confidence) AS avg_confidence FROM mention_records WHERE era IS NOT NULL GROUP BY 1)
    USING (globaleventid)
WHERE era IS NOT NULL AND regexp_full_match(f[4], '[0-9]{4}') AND regexp_full_match(f[3], '[0-9]{4}(0[1-9]|1[0-2])')
GROUP BY ALL
