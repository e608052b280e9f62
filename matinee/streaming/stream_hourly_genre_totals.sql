-- Totals per genre and hour of the log's clock.
WITH sessions AS (SELECT DISTINCT * FROM watch_sessions)
SELECT date_trunc('hour', watched_at) AS hour_start, genre, count(*) AS sessions,
       count(*) FILTER (completed) AS completed_count, coalesce(sum(watch_duration_mins), 0)::BIGINT AS total_mins
FROM sessions JOIN movies USING (movie_id)
WHERE watched_at IS NOT NULL
GROUP BY ALL
