-- Each viewer's volume, last visit, favourite genre and longest run of viewing days.
WITH sessions AS (SELECT DISTINCT * FROM watch_sessions),
favourites AS (
    SELECT user_id, genre AS favourite_genre
    FROM sessions JOIN movies USING (movie_id)
    WHERE genre IS NOT NULL
    GROUP BY user_id, genre
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, genre) = 1
),
days AS (
    SELECT DISTINCT user_id, watched_at::DATE AS day,
           day - (dense_rank() OVER (PARTITION BY user_id ORDER BY watched_at::DATE))::INTEGER AS run
    FROM sessions
    WHERE watched_at IS NOT NULL
),
streaks AS (
    SELECT user_id, max(length) AS longest
    FROM (SELECT user_id, count(*) AS length FROM days GROUP BY user_id, run)
    GROUP BY ALL
)
SELECT user_id, count(session_id) AS sessions, count(DISTINCT movie_id) AS films,
       coalesce(sum(watch_duration_mins), 0)::BIGINT AS total_mins, max(watched_at) AS last_watched_at,
       favourite_genre, coalesce(longest, 0)::INTEGER AS longest_streak_days
FROM users
LEFT JOIN sessions USING (user_id)
LEFT JOIN favourites USING (user_id)
LEFT JOIN streaks USING (user_id)
GROUP BY ALL
