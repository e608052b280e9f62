-- Films, watches and lift for each two genres that a film has together.
WITH films AS (
    SELECT * REPLACE (
        if(isnan(vote_average), NULL, vote_average) AS vote_average,
        if(isnan(popularity), NULL, popularity) AS popularity
    )
    FROM raw_movies
    WHERE id IS NOT NULL AND title <> ''
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY source_order) = 1
),
members AS (
    SELECT *, count(*) OVER (PARTITION BY genre_id) AS genre_films
    FROM (
        SELECT DISTINCT id, try_cast(unnest(regexp_extract_all(genre_ids, '-?\d+')) AS INTEGER) AS genre_id
        FROM films
        WHERE json_valid(genre_ids) AND regexp_full_match(genre_ids, '\s*\[\s*-?\d+(\s*,\s*-?\d+)*\s*\]\s*')
    )
    WHERE genre_id IS NOT NULL
),
watched AS (SELECT movie_id, count(*) AS n FROM watch_sessions GROUP BY ALL)
SELECT a.genre_id AS genre_id_a, b.genre_id AS genre_id_b, count(*) AS films, coalesce(sum(n), 0)::BIGINT AS watches,
       count(*) * (SELECT count(DISTINCT id) FROM members) / (a.genre_films * b.genre_films) AS lift
FROM members a
JOIN members b ON a.id = b.id AND a.genre_id < b.genre_id
LEFT JOIN watched ON movie_id = a.id
GROUP BY a.genre_id, b.genre_id, a.genre_films, b.genre_films
