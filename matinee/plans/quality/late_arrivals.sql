-- Sessions by the days that they lie behind the median date of the last fifteen to arrive.
WITH arrivals AS (
    SELECT day, quantile_disc(day, 0.5) OVER (ORDER BY session_id ROWS 14 PRECEDING) AS arrival
    FROM (SELECT DISTINCT session_id, watched_at::DATE AS day FROM watch_sessions WHERE watched_at IS NOT NULL)
),
delays AS (SELECT greatest(arrival - day, 0)::INTEGER AS days_late FROM arrivals)
SELECT days_late, count(*) AS sessions, count(*) / sum(count(*)) OVER () AS share
FROM delays
GROUP BY days_late
