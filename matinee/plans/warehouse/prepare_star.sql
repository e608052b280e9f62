-- The prepared sessions, each with its film's genre and whether its viewer is known.
WITH films AS (
    SELECT * REPLACE (
        if(isnan(vote_average), NULL, vote_average) AS vote_average,
        if(isnan(popularity), NULL, popularity) AS popularity
    )
    FROM raw_movies
    WHERE id IS NOT NULL AND title <> ''
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY source_order) = 1
),
genres AS (
    SELECT id AS movie_id,
           CASE category WHEN 'popular' THEN 'Action' WHEN 'top_rated' THEN 'Drama'
                WHEN 'now_playing' THEN 'Thriller' WHEN 'upcoming' THEN 'Adventure' ELSE 'Other' END AS genre
    FROM films
),
sessions AS (SELECT DISTINCT * FROM watch_sessions)
SELECT session_id, s.user_id, movie_id, strftime(s.watched_at, '%Y-%m-%d %H:%M:%S') AS watched_at,
       watch_duration_mins, completed, coalesce(watch_hour, hour(s.watched_at))::INTEGER AS watch_hour,
       dayname(s.watched_at) AS watch_day, monthname(s.watched_at) AS watch_month,
       genre, u.user_id IS NOT NULL AS user_known
FROM sessions s
LEFT JOIN genres USING (movie_id)
LEFT JOIN users u ON u.user_id = s.user_id
