-- The well-formed lines that are US events of the ten sectors.
SELECT *, substr(f[39], 3, 2) AS state, f[13] AS actor1type1code, (try_cast(f[31] AS DOUBLE) + 10) * 5 AS score
FROM event_records
WHERE f[38] = 'US' AND f[6] <> 'null' AND length(f[39]) > 2
    AND f[13] IN ('COP', 'GOV', 'AGR', 'BUS', 'DEV', 'EDU', 'ENV', 'HLH', 'MED', 'NGO')
