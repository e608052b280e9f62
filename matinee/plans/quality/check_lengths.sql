-- Text that is too long for its column.
WITH texts (table_name, row_key, column_name, content, max_length) AS (
    SELECT 'movies', movie_id, 'genre', genre, 50 FROM movies
    UNION ALL SELECT 'movies', movie_id, 'original_language', original_language, 10 FROM movies
    UNION ALL SELECT 'movies', movie_id, 'category', category, 20 FROM movies
    UNION ALL SELECT 'users', user_id, 'username', username, 50 FROM users
    UNION ALL SELECT 'users', user_id, 'age_group', age_group, 10 FROM users
    UNION ALL SELECT 'users', user_id, 'region', region, 50 FROM users
)
SELECT table_name, row_key, column_name, length(rtrim(content, ' '))::INTEGER AS actual_length, max_length
FROM texts
WHERE actual_length > max_length
