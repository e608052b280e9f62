-- The films connected by chains of strongly shared audiences, named by their lowest id.
WITH RECURSIVE audiences AS (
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
),
links AS (FROM pairs WHERE shared_viewers >= 3 AND 5 * shared_viewers >= combined_viewers),
reached (origin, movie_id) AS (
    SELECT DISTINCT movie_id, movie_id FROM audiences
    UNION
    SELECT origin, other_movie_id FROM reached JOIN links USING (movie_id) WHERE origin < other_movie_id
)
SELECT movie_id, min(origin) AS cluster_id, count(*) OVER (PARTITION BY min(origin)) AS cluster_size
FROM reached
GROUP BY movie_id
