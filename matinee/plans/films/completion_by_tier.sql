-- Films, watches and completion rate per rating category and popularity tier.
WITH tiers AS (
    SELECT movie_id,
           CASE WHEN vote_average >= 8 THEN 'Excellent' WHEN vote_average >= 6.5 THEN 'Good'
                WHEN vote_average >= 5 THEN 'Average' ELSE 'Poor' END AS rating_category,
           CASE WHEN popularity >= quantile_cont(popularity::DOUBLE, 0.66) OVER () THEN 'High'
                WHEN popularity >= quantile_cont(popularity::DOUBLE, 0.33) OVER () THEN 'Medium'
                ELSE 'Low' END AS popularity_tier
    FROM movies
)
SELECT rating_category, popularity_tier, count(DISTINCT movie_id) AS films, count(session_id) AS watches,
       count(*) FILTER (completed) AS completed_count, completed_count / nullif(watches, 0) AS completion_rate
FROM tiers LEFT JOIN watch_sessions USING (movie_id)
GROUP BY rating_category, popularity_tier
