-- Different viewers in the 1, 7 and 28 days that end on each date, and first-time viewers.
WITH visits AS (
    SELECT DISTINCT user_id, watched_at::DATE AS visited, min(watched_at::DATE) OVER (PARTITION BY user_id) AS joined
    FROM watch_sessions
    WHERE user_id IS NOT NULL AND watched_at IS NOT NULL
)
SELECT watch_date,
       count(DISTINCT user_id) FILTER (visited = watch_date) AS viewers_1d,
       count(DISTINCT user_id) FILTER (visited > watch_date - 7) AS viewers_7d,
       count(DISTINCT user_id) AS viewers_28d,
       count(DISTINCT user_id) FILTER (joined = watch_date) AS new_viewers
FROM (SELECT DISTINCT visited AS watch_date FROM visits)
JOIN visits ON visited BETWEEN watch_date - 27 AND watch_date
GROUP BY ALL
