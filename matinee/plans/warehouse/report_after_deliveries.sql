-- Watches, completions and the mean rating per genre, before and after both deliveries are merged.
WITH fresh AS (
    SELECT id AS movie_id,
           CASE category WHEN 'popular' THEN 'Action' WHEN 'top_rated' THEN 'Drama'
                WHEN 'now_playing' THEN 'Thriller' WHEN 'upcoming' THEN 'Adventure' ELSE 'Other' END AS genre,
           try_cast(try_cast(vote_average::VARCHAR AS DECIMAL(20, 2)) AS DECIMAL(4, 2)) AS vote_average
    FROM raw_movies
    WHERE id IS NOT NULL AND title <> ''
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY source_order) = 1
),
merged_films AS (
    SELECT movie_id, if(m.movie_id IS NULL, f.genre, m.genre) AS genre,
           if(f.movie_id IS NULL, m.vote_average, f.vote_average) AS vote_average
    FROM movies m FULL JOIN fresh f USING (movie_id)
),
merged_sessions AS (
    FROM (FROM session_updates UNION ALL BY NAME FROM watch_sessions)
    QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY update_no DESC NULLS LAST) = 1
),
watched AS (
    SELECT 'before' AS stage, genre, vote_average, completed
    FROM (SELECT DISTINCT * FROM watch_sessions) JOIN movies USING (movie_id)
    UNION ALL
    SELECT 'after', genre, vote_average, completed FROM merged_sessions JOIN merged_films USING (movie_id)
),
totals AS (
    SELECT stage, genre, count(*) AS total_watches, count(*) FILTER (completed) AS completed_count,
           (sum(vote_average) * 100)::HUGEINT AS points, count(vote_average) AS rated
    FROM watched
    GROUP BY ALL
)
SELECT stage, genre, total_watches, completed_count,
       sign(points) * ((2 * abs(points) + rated) // (2 * rated)) / 100 AS avg_rating
FROM totals
