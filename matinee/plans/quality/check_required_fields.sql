-- Film rows that lack an id or a title.
WITH required (table_name, row_key, column_name, content) AS (
    SELECT 'raw_movies', source_order, 'id', id::VARCHAR FROM raw_movies
    UNION ALL SELECT 'raw_movies', source_order, 'title', title FROM raw_movies
    UNION ALL SELECT 'movies', movie_id, 'title', title FROM movies
)
SELECT table_name, row_key, column_name, CASE WHEN content = '' THEN 'empty' ELSE 'null' END AS problem
FROM required
WHERE coalesce(content, '') = ''
