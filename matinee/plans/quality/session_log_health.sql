-- Per day, the sessions, their surplus copies and the number with each kind of fault.
WITH sessions AS (SELECT *, count(*) - 1 AS surplus FROM watch_sessions GROUP BY ALL)
SELECT watched_at::DATE AS watch_date, count(*) AS sessions, sum(surplus)::BIGINT AS copies,
       count(*) - count(s.user_id) AS no_viewer, count(s.user_id) - count(u.user_id) AS unknown_viewer,
       count(*) - count(s.movie_id) AS no_film, count(s.movie_id) - count(m.movie_id) AS unknown_film,
       count(*) - count(*) FILTER (watch_duration_mins BETWEEN 1 AND 1440) AS bad_duration,
       count(*) - count(*) FILTER (watch_hour BETWEEN 0 AND 23) AS bad_hour
FROM sessions s
LEFT JOIN users u ON u.user_id = s.user_id
LEFT JOIN movies m ON m.movie_id = s.movie_id
GROUP BY ALL
