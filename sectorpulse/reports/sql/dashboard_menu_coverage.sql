SELECT 'sector' AS menu, coalesce(sector_code, sector) AS code, sector_label AS label,
    sector_code IS NOT NULL AS in_menu,
    count(DISTINCT globaleventid) AS events, min(month) AS first_month, max(month) AS last_month
FROM sector_menu FULL JOIN counted_rows ON sector = sector_code
GROUP BY ALL
UNION ALL
SELECT 'state', coalesce(state_code, state), state_label, state_code IS NOT NULL,
    count(DISTINCT globaleventid), min(month), max(month)
FROM state_menu FULL JOIN counted_rows ON state = state_code
GROUP BY ALL
