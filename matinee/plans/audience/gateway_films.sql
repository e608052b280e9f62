-- For each film, the viewers who began with it and those who came back within 28 days.
WITH visits AS (
    SELECT *, watched_at::DATE AS day FROM watch_sessions WHERE user_id IS NOT NULL AND watched_at IS NOT NULL
),
debuts AS (FROM visits QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY watched_at, session_id) = 1),
outcomes AS (
    SELECT movie_id,
           EXISTS (FROM visits v WHERE v.user_id = d.user_id AND v.day - d.day BETWEEN 1 AND 28) AS came_back
    FROM debuts d
    WHERE day + 28 <= (SELECT max(day) FROM visits)
)
SELECT movie_id, title, count(*) AS newcomers, count(*) FILTER (came_back) AS returned,
       avg(came_back::INTEGER) AS return_rate
FROM outcomes JOIN movies USING (movie_id)
GROUP BY ALL
