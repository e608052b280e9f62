-- Rows read, bad and stored per table, when a single bad row refuses the load into an empty target.
WITH judged (table_name, bad) AS (
    SELECT 'movies', movie_id IS NULL OR count(*) OVER (PARTITION BY movie_id) > 1 OR title IS NULL
           OR length(rtrim(genre, ' ')) > 50 OR length(rtrim(original_language, ' ')) > 10
              OR length(rtrim(category, ' ')) > 20
    FROM movies
    UNION ALL
    SELECT 'users', user_id IS NULL OR count(*) OVER (PARTITION BY user_id) > 1
           OR length(rtrim(username, ' ')) > 50 OR length(rtrim(age_group, ' ')) > 10
              OR length(rtrim(region, ' ')) > 50
    FROM users
    UNION ALL
    SELECT 'watch_sessions', session_id IS NULL OR count(*) OVER (PARTITION BY session_id) > 1
           OR user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM users)
           OR movie_id IS NOT NULL AND movie_id NOT IN (SELECT movie_id FROM movies)
    FROM watch_sessions
),
counts AS (
    SELECT t.table_name, count(j.table_name) AS rows_read, count(*) FILTER (bad) AS bad_rows
    FROM (VALUES ('movies'), ('users'), ('watch_sessions')) t (table_name)
    LEFT JOIN judged j ON j.table_name = t.table_name
    GROUP BY ALL
)
SELECT *, sum(bad_rows) OVER () = 0 AS loaded, CASE WHEN loaded THEN rows_read ELSE 0 END AS rows_stored
FROM counts
