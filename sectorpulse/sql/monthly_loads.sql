-- Each recent sector event, with the mean confidence of its mentions of the same month: from that month's files alone
-- (scope 'own') and from all files up to that month (scope 'cumulative').
SELECT scope, e.globaleventid, state, date_trunc('month', day)::DATE AS monthyear, actor1type1code, score,
    avg(confidence) AS avg_confidence
FROM sector_records e
JOIN mention_records m ON e.globaleventid = m.globaleventid AND date_trunc('month', day) = date_trunc('month', seen_at)
JOIN (VALUES ('own'), ('cumulative')) AS scopes(scope)
    ON greatest(e.published, m.published) <= strftime(day, '%Y%m')
    AND (scope = 'cumulative' OR least(e.published, m.published) = strftime(day, '%Y%m'))
WHERE e.era = 'recent' AND m.era = 'recent'
GROUP BY scope, e.file_path, e.line_no, e.globaleventid, state, day, actor1type1code, score
