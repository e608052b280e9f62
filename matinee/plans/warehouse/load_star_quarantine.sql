-- The rows of each table by the outcome of loading them.
WITH films AS (
    SELECT movie_id,
           CASE WHEN length(rtrim(genre, ' ')) > 50 OR length(rtrim(original_language, ' ')) > 10
                     OR length(rtrim(category, ' ')) > 20 THEN 'too_long' ELSE 'loaded' END AS outcome
    FROM movies
),
viewers AS (
    SELECT user_id,
           CASE WHEN length(rtrim(username, ' ')) > 50 OR length(rtrim(age_group, ' ')) > 10
                     OR length(rtrim(region, ' ')) > 50 THEN 'too_long' ELSE 'loaded' END AS outcome
    FROM users
),
outcomes (table_name, row_key, outcome) AS (
    SELECT 'movies', * FROM films
    UNION ALL
    SELECT 'users', * FROM viewers
    UNION ALL
    SELECT 'watch_sessions', session_id,
           CASE WHEN row_number() OVER (PARTITION BY session_id) > 1 THEN 'repeat'
                WHEN user_id IS NOT NULL AND v.outcome IS DISTINCT FROM 'loaded' THEN 'unknown_user'
                WHEN movie_id IS NOT NULL AND f.outcome IS DISTINCT FROM 'loaded' THEN 'unknown_movie'
                ELSE 'loaded' END
    FROM watch_sessions LEFT JOIN viewers v USING (user_id) LEFT JOIN films f USING (movie_id)
)
SELECT table_name, outcome, count(*) AS row_count, min(row_key) AS lowest_key, max(row_key) AS highest_key
FROM outcomes
GROUP BY ALL
