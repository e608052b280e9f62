-- The ten most watched films, with their mean minutes rounded half away from zero.
WITH totals AS (
    SELECT title, genre, vote_average, count(*) AS total_watches,
           sum(watch_duration_mins) AS mins, count(watch_duration_mins) AS timed
    FROM watch_sessions JOIN movies USING (movie_id)
    GROUP BY ALL
)
SELECT * EXCLUDE (mins, timed),
       sign(mins) * ((20 * abs(mins) + timed) // (2 * timed)) / 10 AS avg_watch_duration
FROM totals
ORDER BY total_watches DESC, title, genre NULLS LAST, vote_average NULLS LAST
LIMIT 10
