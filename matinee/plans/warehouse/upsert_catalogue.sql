-- The catalogue after a fresh extract has been merged into it.
WITH films AS (
    SELECT * REPLACE (
        if(isnan(vote_average), NULL, vote_average) AS vote_average,
        if(isnan(popularity), NULL, popularity) AS popularity
    )
    FROM raw_movies
    WHERE id IS NOT NULL AND title <> ''
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY source_order) = 1
),
fresh AS (
    SELECT id AS movie_id, title,
           CASE category WHEN 'popular' THEN 'Action' WHEN 'top_rated' THEN 'Drama'
                WHEN 'now_playing' THEN 'Thriller' WHEN 'upcoming' THEN 'Adventure' ELSE 'Other' END AS genre,
           try_cast(try_cast(vote_average::VARCHAR AS DECIMAL(20, 2)) AS DECIMAL(4, 2)) AS vote_average, vote_count,
           try_cast(try_cast(popularity::VARCHAR AS DECIMAL(20, 4)) AS DECIMAL(10, 4)) AS popularity
    FROM films
),
stored AS (SELECT movie_id, title, genre, vote_average, vote_count, popularity FROM movies),
changed AS (SELECT f.* REPLACE (s.genre AS genre) FROM fresh f JOIN stored s USING (movie_id) EXCEPT FROM stored)
SELECT *, 'inserted' AS action FROM fresh ANTI JOIN stored USING (movie_id)
UNION ALL
SELECT *, 'updated' FROM changed
UNION ALL
SELECT *, 'unchanged' FROM stored ANTI JOIN changed USING (movie_id)
