SELECT state, month, sector,
    (row_number() OVER (PARTITION BY state, month, sector ORDER BY mention_count DESC, globaleventid))::INT AS position,
    globaleventid, mention_count AS mentions, min(sourceurl) AS sourceurl
FROM counted_rows
GROUP BY state, month, sector, globaleventid, mention_count
QUALIFY position <= 3
