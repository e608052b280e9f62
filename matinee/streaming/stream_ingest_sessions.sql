-- Every session once, with the outcome of loading it.
SELECT DISTINCT *,
       CASE WHEN user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM users) THEN 'unknown_user'
            WHEN movie_id IS NOT NULL AND movie_id NOT IN (SELECT movie_id FROM movies) THEN 'unknown_movie'
            ELSE 'loaded' END AS outcome
FROM watch_sessions
