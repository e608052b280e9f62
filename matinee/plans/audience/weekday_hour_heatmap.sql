-- Every cell of weekday and stored hour for each region.
WITH used AS (
    SELECT region, dayname(watched_at) AS watch_day, watch_hour
    FROM watch_sessions JOIN users USING (user_id)
    WHERE watched_at IS NOT NULL AND watch_hour BETWEEN 0 AND 23
),
week AS (
    SELECT region, count(*) AS total,
           unnest(range(TIMESTAMP '2024-01-01', TIMESTAMP '2024-01-08', INTERVAL 1 HOUR)) AS cell
    FROM used
    GROUP BY region
)
SELECT w.region, dayname(cell) AS watch_day, hour(cell)::INTEGER AS watch_hour,
       count(u.watch_hour) AS sessions, count(u.watch_hour) / total AS share
FROM week w
LEFT JOIN used u ON u.region IS NOT DISTINCT FROM w.region AND u.watch_day = dayname(cell) AND u.watch_hour = hour(cell)
GROUP BY w.region, cell, total
