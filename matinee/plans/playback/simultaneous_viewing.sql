-- Accounts with sessions that overlap, by comparing each session with the account's others.
WITH played AS (
    SELECT DISTINCT session_id, user_id, watched_at AS began, watched_at + to_minutes(watch_duration_mins) AS ended
    FROM watch_sessions
    WHERE watch_duration_mins > 0
),
compared AS (
    SELECT a.user_id, a.began, count(*) FILTER (b.began <= a.began) AS playing, count(*) > 1 AS shared
    FROM played a
    JOIN played b ON a.user_id = b.user_id AND a.began < b.ended AND b.began < a.ended
    GROUP BY a.session_id, a.user_id, a.began
)
SELECT user_id, max(playing) AS peak_sessions, count(*) FILTER (shared) AS overlapping_sessions,
       min(began) FILTER (playing > 1) AS first_overlap_at
FROM compared
GROUP BY ALL
HAVING peak_sessions > 1
