SELECT kind, slot + INTERVAL 15 MINUTE AS gap_start, lead(slot) OVER (PARTITION BY kind ORDER BY slot) AS gap_end,
    date_diff('minute', gap_start, gap_end) // 15 AS missing_slots
FROM (
    SELECT DISTINCT kind, time_bucket(INTERVAL 15 MINUTE, try_strptime(file_id, '%Y%m%d%H%M%S')) AS slot
    FROM announced_files
)
WHERE slot IS NOT NULL
QUALIFY gap_end > gap_start
