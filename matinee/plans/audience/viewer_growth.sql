-- New, retained, regained and lost viewers of each month.
WITH active AS (
    SELECT *, min(month_start) OVER (PARTITION BY user_id) = month_start AS is_new
    FROM (SELECT DISTINCT user_id, date_trunc('month', watched_at)::DATE AS month_start FROM watch_sessions)
    WHERE user_id IS NOT NULL AND month_start IS NOT NULL
),
expected AS (SELECT user_id, (month_start + INTERVAL 1 MONTH)::DATE AS month_start, true AS was_active FROM active)
SELECT month_start, count(*) FILTER (is_new) AS new_viewers,
       count(*) FILTER (NOT is_new AND was_active) AS retained_viewers,
       count(*) FILTER (NOT is_new AND was_active IS NULL) AS regained_viewers,
       if(complete, count(*) FILTER (is_new IS NULL), NULL) AS lost_viewers, complete
FROM (
    SELECT *, last_day(month_start) <= (SELECT max(watched_at) FROM watch_sessions WHERE user_id IS NOT NULL) AS complete
    FROM active FULL JOIN expected USING (user_id, month_start)
)
WHERE month_start <= (SELECT max(month_start) FROM active)
GROUP BY month_start, complete
