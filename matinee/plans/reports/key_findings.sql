-- The most watched genre, the peak hour and the most watched film.
WITH known AS (SELECT * FROM watch_sessions JOIN movies USING (movie_id)),
winners (finding, label, sessions, everything) AS (
    (SELECT 'top_genre', genre, count(*), (SELECT count(*) FROM known)
     FROM known WHERE genre IS NOT NULL GROUP BY genre ORDER BY 3 DESC, genre LIMIT 1)
    UNION ALL
    (SELECT 'peak_hour', watch_hour::VARCHAR, count(*), (SELECT count(*) FROM watch_sessions)
     FROM watch_sessions WHERE watch_hour IS NOT NULL GROUP BY watch_hour ORDER BY 3 DESC, watch_hour LIMIT 1)
    UNION ALL
    (SELECT 'top_film', title, count(*), (SELECT count(*) FROM known)
     FROM known GROUP BY title, genre, vote_average ORDER BY 3 DESC, title LIMIT 1)
)
SELECT finding, label, sessions, (2000 * sessions + everything) // (2 * everything) / 10 AS pct
FROM winners
