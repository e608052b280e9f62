-- The popularities at which the Medium and the High tier begin.
WITH films AS (
    SELECT * REPLACE (
        if(isnan(vote_average), NULL, vote_average) AS vote_average,
        if(isnan(popularity), NULL, popularity) AS popularity
    )
    FROM raw_movies
    WHERE id IS NOT NULL AND title <> ''
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY source_order) = 1
)
SELECT count(popularity) AS films, quantile_cont(popularity, 0.33) AS p33, quantile_cont(popularity, 0.66) AS p66
FROM films
