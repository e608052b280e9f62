-- For every film, the three films that viewers most often watch directly after it.
WITH sessions AS (SELECT DISTINCT * FROM watch_sessions),
steps AS (
    SELECT movie_id, lead(movie_id) OVER (PARTITION BY user_id ORDER BY watched_at, session_id) AS next_movie_id
    FROM sessions
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND watched_at IS NOT NULL
)
SELECT movie_id,
       (row_number() OVER (PARTITION BY movie_id ORDER BY count(*) DESC, next_movie_id))::INTEGER AS position,
       next_movie_id, count(*) AS moves, count(*) / sum(count(*)) OVER (PARTITION BY movie_id) AS share
FROM steps
WHERE movie_id <> next_movie_id
GROUP BY movie_id, next_movie_id
QUALIFY position <= 3
