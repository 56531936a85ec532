SELECT file_id, kind, left(file_id, 6)::INT AS year_month, listings, fields[-1] AS url,
    CASE WHEN len(fields) = 3 AND regexp_full_match(fields[1], '[0-9]{1,18}') THEN fields[1]::BIGINT END AS size_bytes,
    CASE WHEN len(fields) = 3 THEN lower(fields[2]) END AS listed_md5
FROM (
    SELECT file_id, kind, regexp_extract_all(line_text, '[^ ]+') AS fields,
        count(*) OVER (PARTITION BY file_id, kind) AS listings
    FROM announced_files
    WHERE left(file_id, 6) >= '202007'
    QUALIFY line_no = max(line_no) OVER (PARTITION BY file_id, kind)
)
