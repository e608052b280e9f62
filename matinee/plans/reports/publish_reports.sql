-- For each published report, its rows and the sum of its counting column.
WITH known AS (SELECT * FROM watch_sessions JOIN movies USING (movie_id)),
films AS (SELECT count(*) AS n FROM known GROUP BY title, genre, vote_average ORDER BY n DESC LIMIT 10),
genres AS (SELECT count(*) AS n FROM known GROUP BY genre),
titles AS (SELECT count(*) AS n FROM known GROUP BY genre, title ORDER BY genre NULLS LAST, n DESC LIMIT 20),
accounts AS (
    SELECT count(*) AS n
    FROM watch_sessions JOIN users USING (user_id)
    GROUP BY username, region, age_group
    ORDER BY sum(watch_duration_mins) DESC NULLS FIRST, username, region, age_group
    LIMIT 5
),
parts AS (
    SELECT count(*) AS n
    FROM watch_sessions
    GROUP BY watch_hour BETWEEN 6 AND 11 IS TRUE, watch_hour BETWEEN 12 AND 17 IS TRUE,
             watch_hour BETWEEN 18 AND 22 IS TRUE
),
months AS (SELECT count(*) AS n FROM watch_sessions GROUP BY month(watched_at)),
hours AS (SELECT count(*) AS n FROM watch_sessions GROUP BY watch_hour),
sizes (n) AS (
    SELECT unnest([(SELECT count(*) FROM movies), (SELECT count(*) FROM users), (SELECT count(*) FROM watch_sessions)])
),
controls (report, row_count, count_sum) AS (
    SELECT 'table_counts', count(*), sum(n) FROM sizes
    UNION ALL SELECT 'top_movies', count(*), sum(n) FROM films
    UNION ALL SELECT 'genre_popularity', count(*), sum(n) FROM genres
    UNION ALL SELECT 'time_of_day_share', count(*), sum(n) FROM parts
    UNION ALL SELECT 'completion_by_genre', count(*), sum(n) FROM genres
    UNION ALL SELECT 'top_users', count(*), sum(n) FROM accounts
    UNION ALL SELECT 'monthly_trend', count(*), sum(n) FROM months
    UNION ALL SELECT 'rank_in_genre', count(*), sum(n) FROM titles
    UNION ALL SELECT 'trending_panel', count(*), sum(n) FROM films
    UNION ALL SELECT 'genre_panel', count(*), sum(n) FROM genres
    UNION ALL SELECT 'hourly_panel', count(*), sum(n) FROM hours
)
SELECT report, row_count, coalesce(count_sum, 0)::BIGINT AS count_sum
FROM controls
