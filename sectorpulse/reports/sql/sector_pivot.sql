SELECT state, month, count(DISTINCT globaleventid) AS events,
    sum(score) FILTER (sector = 'COP') AS cop,
    sum(score) FILTER (sector = 'GOV') AS gov,
    sum(score) FILTER (sector = 'AGR') AS agr,
    sum(score) FILTER (sector = 'BUS') AS bus,
    sum(score) FILTER (sector = 'DEV') AS dev,
    sum(score) FILTER (sector = 'EDU') AS edu,
    sum(score) FILTER (sector = 'ENV') AS env,
    sum(score) FILTER (sector = 'HLH') AS hlh,
    sum(score) FILTER (sector = 'MED') AS med,
    sum(score) FILTER (sector = 'NGO') AS ngo
FROM counted_rows
GROUP BY state, month
