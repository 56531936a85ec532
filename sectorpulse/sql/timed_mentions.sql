-- All mentions, with their time if it is valid and their source if it has a name.
SELECT *,
    CASE WHEN regexp_full_match(mentiontimedate, '[0-9]{14}') THEN try_strptime(mentiontimedate, '%Y%m%d%H%M%S') END
        AS seen_at,
    nullif(lower(trim(mentionsourcename, ' ')), '') AS source
FROM news_mentions
