-- Sessions and minutes per month name.
SELECT monthname(watched_at) AS watch_month, count(*) AS total_sessions,
       sum(watch_duration_mins)::BIGINT AS total_mins
FROM watch_sessions
GROUP BY ALL
ORDER BY total_sessions DESC, watch_month NULLS LAST
