-- Per genre, abandoned sessions and those returned to or finished within a week.
WITH sessions AS (SELECT DISTINCT * FROM watch_sessions),
dropped AS (
    SELECT a.movie_id, count(b.session_id) > 0 AS came_back, bool_or(b.completed) AS got_through
    FROM sessions a
    LEFT JOIN sessions b ON a.user_id = b.user_id AND a.movie_id = b.movie_id
        AND b.watched_at > a.watched_at AND b.watched_at <= a.watched_at + INTERVAL 168 HOUR
    WHERE a.user_id IS NOT NULL AND a.watched_at IS NOT NULL AND a.completed IS NOT TRUE
    GROUP BY a.session_id, a.movie_id
)
SELECT genre, count(*) AS abandoned, count(*) FILTER (came_back) AS resumed, count(*) FILTER (got_through) AS finished
FROM dropped JOIN movies USING (movie_id)
GROUP BY ALL
