WITH listings AS (
    SELECT string_split(f[3], '/')[-1] AS file_name, try_cast(f[1] AS BIGINT) AS listed_bytes, lower(f[2]) AS checksum
    FROM (SELECT line_no, string_split(trim(line_text, ' '), ' ') AS f FROM feed_manifest)
    WHERE len(f) = 3 AND regexp_full_match(f[1], '[0-9]{1,18}') AND f[2] <> ''
        AND (f[3] LIKE '%.export.CSV.zip' OR f[3] LIKE '%.mentions.CSV.zip')
    QUALIFY line_no = max(line_no) OVER (PARTITION BY file_name)
)
SELECT file_name, listed_bytes, octet_length(zip_bytes) AS actual_bytes,
    CASE
        WHEN checksum IS NULL THEN 'unlisted' WHEN zip_bytes IS NULL THEN 'missing'
        WHEN listed_bytes <> actual_bytes THEN 'wrong_size' WHEN checksum <> md5(zip_bytes) THEN 'wrong_checksum'
        ELSE 'ok'
    END AS status
FROM listings FULL JOIN feed_archives USING (file_name)
