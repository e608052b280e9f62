-- Each viewer's sessions, united wherever the pause between them is at most thirty minutes.
WITH played AS (
    SELECT DISTINCT session_id, user_id, watched_at AS began, greatest(watch_duration_mins, 0) AS mins,
           watched_at + to_minutes(mins) AS ended
    FROM watch_sessions
    WHERE user_id IS NOT NULL AND watched_at IS NOT NULL
),
openers AS (
    SELECT DISTINCT user_id, began AS started_at
    FROM played a
    WHERE NOT EXISTS (
        FROM played b WHERE b.user_id = a.user_id AND b.began < a.began AND a.began <= b.ended + INTERVAL 30 MINUTE
    )
)
SELECT p.user_id, started_at, max(ended) AS ended_at, count(*) AS sessions, sum(mins)::BIGINT AS total_mins
FROM played p ASOF JOIN openers o ON o.user_id = p.user_id AND o.started_at <= p.began
GROUP BY ALL
