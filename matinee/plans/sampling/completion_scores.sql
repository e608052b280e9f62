-- Each session's rating and rule-based chance of completion.
SELECT session_id, s.movie_id,
       CASE WHEN m.movie_id IS NULL THEN 6 ELSE vote_average END::DOUBLE AS rating,
       least(rating / 10 + 0.2, 0.9) AS completion_score
FROM watch_sessions s LEFT JOIN movies m ON m.movie_id = s.movie_id
