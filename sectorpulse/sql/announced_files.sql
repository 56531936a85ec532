-- The manifest lines whose last number has 14 digits, once for each kind they name.
SELECT line_no, line_text, kind, regexp_extract_all(line_text, '[0-9]+')[-1] AS file_id
FROM feed_manifest JOIN (VALUES ('export'), ('mentions')) AS kinds(kind) ON contains(line_text, kind)
WHERE length(file_id) = 14
