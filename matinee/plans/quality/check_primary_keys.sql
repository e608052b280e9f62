-- Null and repeated key values of each table.
WITH keys (table_name, key_value) AS (
    SELECT 'movies', movie_id FROM movies
    UNION ALL SELECT 'users', user_id FROM users
    UNION ALL SELECT 'watch_sessions', session_id FROM watch_sessions
    UNION ALL SELECT 'raw_movies', id FROM raw_movies
    UNION ALL SELECT 'session_updates', session_id FROM session_updates
)
SELECT table_name, key_value, count(*) AS row_count
FROM keys
GROUP BY ALL
HAVING key_value IS NULL OR row_count > 1
