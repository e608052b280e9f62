-- Every film ranked by watches, with the running share of all watches.
WITH films AS (
    SELECT movie_id, count(session_id) AS watches FROM movies LEFT JOIN watch_sessions USING (movie_id) GROUP BY ALL
)
SELECT *, row_number() OVER ranking AS position,
       sum(watches) OVER ranking / nullif(sum(watches) OVER (), 0) AS cumulative_share
FROM films
WINDOW ranking AS (ORDER BY watches DESC, movie_id)
