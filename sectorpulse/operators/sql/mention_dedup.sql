SELECT globaleventid, mentionidentifier, confidence, mentiontimedate, mentionsourcename,
    count(*) OVER (PARTITION BY globaleventid, mentionidentifier) AS copies
FROM news_mentions
WHERE globaleventid IS NOT NULL AND mentionidentifier <> ''
QUALIFY row_number() OVER (
    PARTITION BY globaleventid, mentionidentifier
    ORDER BY confidence DESC NULLS LAST, mentiontimedate NULLS LAST, mentionsourcename NULLS LAST
) = 1
