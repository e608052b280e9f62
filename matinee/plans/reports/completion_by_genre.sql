-- How often each genre is watched to the end.
SELECT genre, count(*) AS total_watches, count(*) FILTER (completed) AS completed_count,
       (2000 * completed_count + total_watches) // (2 * total_watches) / 10 AS completion_pct
FROM watch_sessions JOIN movies USING (movie_id)
GROUP BY genre
ORDER BY completion_pct DESC, genre NULLS LAST
