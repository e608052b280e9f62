-- Every session once, with the attributes of its film and its viewer.
WITH sessions AS (SELECT DISTINCT * FROM watch_sessions)
SELECT s.*, title, genre, vote_average, age_group, region, date_trunc('month', watched_at)::DATE AS month_start,
       CASE WHEN watch_hour BETWEEN 6 AND 11 THEN 'Morning' WHEN watch_hour BETWEEN 12 AND 17 THEN 'Afternoon'
            WHEN watch_hour BETWEEN 18 AND 22 THEN 'Evening' ELSE 'Night' END AS time_of_day
FROM sessions s LEFT JOIN movies USING (movie_id) LEFT JOIN users USING (user_id)
