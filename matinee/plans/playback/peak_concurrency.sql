-- Per day, the most sessions playing at the moment when one of them starts.
WITH played AS (
    SELECT DISTINCT session_id, watched_at AS began, watched_at + to_minutes(watch_duration_mins) AS ended
    FROM watch_sessions
    WHERE watched_at IS NOT NULL AND watch_duration_mins > 0
),
moments AS (
    SELECT moment, starts, count(*) AS playing
    FROM (SELECT began AS moment, count(*) AS starts FROM played GROUP BY ALL)
    JOIN played ON began <= moment AND moment < ended
    GROUP BY ALL
)
SELECT moment::DATE AS watch_date, sum(starts)::BIGINT AS started, max(playing) AS peak_sessions,
       first(moment ORDER BY playing DESC, moment) AS peak_at
FROM moments
GROUP BY ALL
