-- The labels of every film and the calendar names of every session.
WITH ranked AS (
    SELECT popularity, row_number() OVER (ORDER BY popularity) - 1 AS place, count(*) OVER () - 1 AS last
    FROM movies
    WHERE popularity IS NOT NULL
)
SELECT 'movies' AS table_name, movie_id AS row_key,
       CASE WHEN popularity >= (SELECT min(popularity) FROM ranked WHERE 100 * place >= 66 * last) THEN 'High'
            WHEN popularity >= (SELECT min(popularity) FROM ranked WHERE 100 * place >= 33 * last) THEN 'Medium'
            ELSE 'Low' END AS popularity_tier,
       CASE WHEN vote_average >= 8 THEN 'Excellent' WHEN vote_average >= 6.5 THEN 'Good'
            WHEN vote_average >= 5 THEN 'Average' ELSE 'Poor' END AS rating_category
FROM movies
UNION ALL BY NAME
SELECT DISTINCT 'watch_sessions' AS table_name, session_id AS row_key,
       dayname(watched_at) AS watch_day, monthname(watched_at) AS watch_month
FROM watch_sessions
