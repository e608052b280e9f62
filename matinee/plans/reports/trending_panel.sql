-- The ten most watched films, under display names.
SELECT title AS "Movie", genre AS "Genre", vote_average AS "Rating", count(*) AS "Watch Count"
FROM watch_sessions JOIN movies USING (movie_id)
GROUP BY ALL
ORDER BY 4 DESC, 1, 2 NULLS LAST, 3 NULLS LAST
LIMIT 10
