-- Watched films that the catalogue lacks, with their title in the extract if it has one.
WITH films AS (
    SELECT * REPLACE (
        if(isnan(vote_average), NULL, vote_average) AS vote_average,
        if(isnan(popularity), NULL, popularity) AS popularity
    )
    FROM raw_movies
    WHERE id IS NOT NULL AND title <> ''
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY source_order) = 1
)
SELECT movie_id, count(DISTINCT session_id) AS sessions, min(watched_at) AS first_watched_at,
       max(watched_at) AS last_watched_at, title
FROM watch_sessions ANTI JOIN movies USING (movie_id) LEFT JOIN films ON id = movie_id
WHERE movie_id IS NOT NULL
GROUP BY ALL
