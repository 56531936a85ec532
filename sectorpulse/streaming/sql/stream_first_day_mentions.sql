SELECT globaleventid, state, sector,
    CASE WHEN regexp_full_match(dateadded, '[0-9]{14}') THEN try_strptime(dateadded, '%Y%m%d%H%M%S') END AS added_at,
    seen_at AS mentioned_at, mentionsourcename, confidence
FROM sector_rows JOIN timed_mentions USING (globaleventid)
WHERE seen_at >= added_at AND seen_at < added_at + INTERVAL 24 HOUR
