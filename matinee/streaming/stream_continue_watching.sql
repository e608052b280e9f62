-- The latest session of each viewer and film, where it was not completed.
SELECT user_id, movie_id, session_id, watched_at, watch_duration_mins
FROM watch_sessions
WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND watched_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY watched_at DESC, session_id DESC) = 1
    AND completed IS NOT TRUE
