-- Row counts, genre and rating frequencies, and the five most popular films.
WITH films AS (
    SELECT * REPLACE (
        if(isnan(vote_average), NULL, vote_average) AS vote_average,
        if(isnan(popularity), NULL, popularity) AS popularity
    )
    FROM raw_movies
    WHERE id IS NOT NULL AND title <> ''
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY source_order) = 1
),
labelled AS (
    SELECT *,
           CASE category WHEN 'popular' THEN 'Action' WHEN 'top_rated' THEN 'Drama'
                WHEN 'now_playing' THEN 'Thriller' WHEN 'upcoming' THEN 'Adventure' ELSE 'Other' END AS genre,
           CASE WHEN vote_average >= 8 THEN 'Excellent' WHEN vote_average >= 6.5 THEN 'Good'
                WHEN vote_average >= 5 THEN 'Average' ELSE 'Poor' END AS rating
    FROM films
),
counts (section, position, label, total) AS (
    SELECT 'rows', 1, 'movies', count(*) FROM films
    UNION ALL SELECT 'rows', 2, 'users', count(*) FROM users
    UNION ALL SELECT 'rows', 3, 'watch_sessions', count(*) FROM watch_sessions
    UNION ALL
    SELECT 'genre', (row_number() OVER (ORDER BY count(*) DESC, genre))::INTEGER, genre, count(*)
    FROM labelled GROUP BY genre
    UNION ALL
    SELECT 'rating', (row_number() OVER (ORDER BY count(*) DESC, rating))::INTEGER, rating, count(*)
    FROM labelled GROUP BY rating
)
SELECT * FROM counts
UNION ALL BY NAME
SELECT 'top' AS section, (row_number() OVER (ORDER BY popularity DESC, source_order))::INTEGER AS position,
       title AS label, genre, vote_average, popularity
FROM labelled
WHERE popularity IS NOT NULL
QUALIFY position <= 5
