-- The five most watched films of each region and age group.
SELECT region, age_group,
       (row_number() OVER (PARTITION BY region, age_group ORDER BY count(*) DESC, movie_id))::INTEGER AS position,
       movie_id, title, count(*) AS watches,
       count(*) / sum(count(*)) OVER (PARTITION BY region, age_group) AS share
FROM watch_sessions JOIN users USING (user_id) JOIN movies USING (movie_id)
GROUP BY region, age_group, movie_id, title
QUALIFY position <= 5
