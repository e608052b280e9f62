-- The five accounts with the most minutes; an unknown total counts as the largest.
SELECT username, region, age_group, count(*) AS sessions, sum(watch_duration_mins)::BIGINT AS total_mins_watched
FROM watch_sessions JOIN users USING (user_id)
GROUP BY ALL
ORDER BY total_mins_watched DESC NULLS FIRST, username NULLS LAST, region NULLS LAST, age_group NULLS LAST
LIMIT 5
