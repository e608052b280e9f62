-- Sessions per stored hour, under display names.
SELECT watch_hour AS "Hour", count(*) AS "Sessions"
FROM watch_sessions
GROUP BY ALL
ORDER BY 1 NULLS LAST
