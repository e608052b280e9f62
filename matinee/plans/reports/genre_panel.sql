-- Watches per genre, under display names.
SELECT genre AS "Genre", count(*) AS "Total Watches"
FROM watch_sessions JOIN movies USING (movie_id)
GROUP BY ALL
ORDER BY 2 DESC, 1 NULLS LAST
