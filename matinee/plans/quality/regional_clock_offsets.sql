-- Each region's most frequent difference between the stored hour and the log's.
SELECT region, ((watch_hour - hour(watched_at) + 35) % 24 - 11)::INTEGER AS offset_hours,
       (sum(count(*)) OVER whole)::BIGINT AS sessions, count(*) / sum(count(*)) OVER whole AS share
FROM watch_sessions JOIN users USING (user_id)
WHERE watched_at IS NOT NULL AND watch_hour BETWEEN 0 AND 23
GROUP BY region, offset_hours
WINDOW whole AS (PARTITION BY region)
QUALIFY row_number() OVER (PARTITION BY region ORDER BY count(*) DESC, offset_hours) = 1
