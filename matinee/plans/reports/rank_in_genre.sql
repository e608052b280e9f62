-- Titles ranked by watches within their genre; the first twenty rows in genre order.
SELECT genre, title, count(*) AS total_watches,
       (rank() OVER (PARTITION BY genre ORDER BY count(*) DESC))::INTEGER AS rank_in_genre
FROM watch_sessions JOIN movies USING (movie_id)
GROUP BY genre, title
ORDER BY genre NULLS LAST, rank_in_genre, title
LIMIT 20
