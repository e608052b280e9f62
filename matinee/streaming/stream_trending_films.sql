-- The ten most watched films of every period of seven days.
WITH counted AS (
    SELECT watched_at::DATE + unnest(range(7))::INTEGER AS last_date, movie_id, title
    FROM watch_sessions JOIN movies USING (movie_id)
    WHERE watched_at IS NOT NULL
)
SELECT last_date, (row_number() OVER (PARTITION BY last_date ORDER BY count(*) DESC, movie_id))::INTEGER AS position,
       movie_id, title, count(*) AS watches
FROM counted
GROUP BY last_date, movie_id, title
QUALIFY position <= 10
