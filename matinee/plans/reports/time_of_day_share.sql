-- Sessions and their percentage per part of the day.
WITH parts AS (
    SELECT CASE WHEN watch_hour BETWEEN 6 AND 11 THEN 'Morning' WHEN watch_hour BETWEEN 12 AND 17 THEN 'Afternoon'
                WHEN watch_hour BETWEEN 18 AND 22 THEN 'Evening' ELSE 'Night' END AS time_of_day,
           count(*) OVER () AS everything
    FROM watch_sessions
)
SELECT time_of_day, count(*) AS total_sessions, (2000 * count(*) + everything) // (2 * everything) / 10 AS pct
FROM parts
GROUP BY time_of_day, everything
ORDER BY total_sessions DESC, time_of_day
