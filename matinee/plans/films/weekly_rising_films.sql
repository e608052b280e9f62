-- Each week's ten largest gains in watches over the week before.
WITH weekly AS (
    SELECT date_trunc('week', watched_at)::DATE AS week_start, movie_id, title, count(*) AS watches
    FROM watch_sessions JOIN movies USING (movie_id)
    WHERE watched_at IS NOT NULL
    GROUP BY ALL
),
gains AS (
    SELECT w.*, coalesce(p.watches, 0) AS previous_watches, w.watches - previous_watches AS gain
    FROM weekly w LEFT JOIN weekly p ON p.movie_id = w.movie_id AND p.week_start = w.week_start - 7
)
SELECT week_start, (row_number() OVER (PARTITION BY week_start ORDER BY gain DESC, movie_id))::INTEGER AS position,
       movie_id, title, watches, previous_watches, gain
FROM gains
WHERE gain > 0
QUALIFY position <= 10
