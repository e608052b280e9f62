-- The hour, genre and film panels over the newest version of every session.
WITH newest AS (
    FROM (FROM session_updates UNION ALL BY NAME FROM watch_sessions)
    QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY update_no DESC NULLS LAST) = 1
),
known AS (SELECT * FROM newest JOIN movies USING (movie_id)),
panels AS (
    SELECT 'hour' AS panel, watch_hour, count(*) AS sessions FROM newest GROUP BY watch_hour
    UNION ALL BY NAME
    SELECT 'genre' AS panel, genre, count(*) AS sessions FROM known GROUP BY genre
    UNION ALL BY NAME
    (SELECT 'film' AS panel, title, genre, vote_average, count(*) AS sessions
     FROM known
     GROUP BY title, genre, vote_average
     ORDER BY sessions DESC, title, genre NULLS LAST, vote_average NULLS LAST
     LIMIT 10)
)
SELECT panel, watch_hour, genre, title, vote_average, sessions FROM panels
