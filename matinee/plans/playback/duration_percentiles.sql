-- Percentiles of the minutes of finished and abandoned sessions per genre.
SELECT genre, completed IS TRUE AS completed, count(*) AS sessions,
       quantile_cont(watch_duration_mins, 0.25) AS p25, quantile_cont(watch_duration_mins, 0.5) AS p50,
       quantile_cont(watch_duration_mins, 0.75) AS p75, quantile_cont(watch_duration_mins, 0.95) AS p95
FROM watch_sessions JOIN movies USING (movie_id)
WHERE watch_duration_mins IS NOT NULL
GROUP BY ALL
