-- For every film, the five with the most similar audiences among those sharing two viewers.
WITH audiences AS (
    SELECT user_id, movie_id, count(*) OVER (PARTITION BY movie_id) AS viewers
    FROM (SELECT DISTINCT user_id, movie_id FROM watch_sessions)
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL
),
pairs AS (
    SELECT a.movie_id, b.movie_id AS other_movie_id, count(*) AS shared_viewers,
           a.viewers + b.viewers - count(*) AS combined_viewers
    FROM audiences a
    JOIN audiences b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
    GROUP BY a.movie_id, b.movie_id, a.viewers, b.viewers
)
SELECT movie_id,
       (row_number() OVER (
           PARTITION BY movie_id ORDER BY shared_viewers / combined_viewers DESC, other_movie_id
       ))::INTEGER AS position,
       other_movie_id, shared_viewers, shared_viewers / combined_viewers AS similarity
FROM pairs
WHERE shared_viewers >= 2
QUALIFY position <= 5
