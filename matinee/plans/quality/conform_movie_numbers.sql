-- Scores rounded from their shortest text to the stored types, with overflow flags.
WITH rounded AS (
    SELECT *,
           try_cast(vote_average::VARCHAR AS DECIMAL(20, 2)) AS rating,
           try_cast(popularity::VARCHAR AS DECIMAL(20, 4)) AS score
    FROM raw_movies
)
SELECT source_order, id,
       try_cast(rating AS DECIMAL(4, 2)) AS vote_average, try_cast(score AS DECIMAL(10, 4)) AS popularity,
       isnan(r.vote_average) IS FALSE AND coalesce(abs(rating) >= 100, true) AS vote_average_overflow,
       isnan(r.popularity) IS FALSE AND coalesce(abs(score) >= 1000000, true) AS popularity_overflow
FROM rounded r
