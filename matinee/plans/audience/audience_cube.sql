-- Totals and different viewers for every subset of genre, region and age group.
SELECT grouping(genre, region, age_group)::INTEGER AS level, genre, region, age_group,
       count(*) AS watches, count(*) FILTER (completed) AS completed_count,
       coalesce(sum(watch_duration_mins), 0)::BIGINT AS total_mins, count(DISTINCT user_id) AS viewers
FROM watch_sessions JOIN users USING (user_id) JOIN movies USING (movie_id)
GROUP BY CUBE (genre, region, age_group)
HAVING watches > 0
