-- Sessions that name an unknown viewer or film.
SELECT session_id, 'user_id' AS column_name, user_id AS missing_key
FROM watch_sessions ANTI JOIN users USING (user_id)
WHERE user_id IS NOT NULL
UNION
SELECT session_id, 'movie_id', movie_id
FROM watch_sessions ANTI JOIN movies USING (movie_id)
WHERE movie_id IS NOT NULL
