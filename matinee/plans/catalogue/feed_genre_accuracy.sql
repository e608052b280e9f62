-- Per feed, how often its stand-in genre is a film's true main genre.
WITH films AS (
    SELECT * REPLACE (
        if(isnan(vote_average), NULL, vote_average) AS vote_average,
        if(isnan(popularity), NULL, popularity) AS popularity
    )
    FROM raw_movies
    WHERE id IS NOT NULL AND title <> ''
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY source_order) = 1
),
newest AS (
    SELECT json_extract(CASE WHEN status = 200 AND json_valid(body) THEN body END, '$.genres[*]') AS entries
    FROM genre_responses
    WHERE language = 'en-US'
    ORDER BY response_id DESC
    LIMIT 1
),
genres AS (
    SELECT (entry ->> 'id')::INTEGER AS genre_id, entry ->> 'name' AS name
    FROM (SELECT unnest(entries) AS entry, generate_subscripts(entries, 1) AS place FROM newest)
    WHERE genre_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY genre_id ORDER BY place DESC) = 1
),
compared AS (
    SELECT category, name,
           CASE category WHEN 'popular' THEN 'Action' WHEN 'top_rated' THEN 'Drama'
                WHEN 'now_playing' THEN 'Thriller' WHEN 'upcoming' THEN 'Adventure' ELSE 'Other' END AS stand_in
    FROM films
    JOIN genres ON json_valid(genre_ids)
        AND genre_id = try_cast(regexp_extract(genre_ids, '^\s*\[\s*(-?\d+)(\s*,\s*-?\d+)*\s*\]\s*$', 1) AS INTEGER)
    WHERE name <> 'Other'
)
SELECT category, stand_in, count(*) AS films, count(*) FILTER (name = stand_in) AS correct,
       avg((name = stand_in)::INTEGER) AS accuracy
FROM compared
GROUP BY ALL
