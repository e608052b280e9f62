-- Rows, missing values, different values and the commonest value's rows per feed and column.
WITH cells (category, column_name, content) AS (
    SELECT category, 'id', id::VARCHAR FROM raw_movies
    UNION ALL SELECT category, 'title', title FROM raw_movies
    UNION ALL SELECT category, 'release_date', release_date FROM raw_movies
    UNION ALL SELECT category, 'popularity', (if(isnan(popularity), NULL, popularity) + 0)::VARCHAR FROM raw_movies
    UNION ALL SELECT category, 'vote_average', (if(isnan(vote_average), NULL, vote_average) + 0)::VARCHAR FROM raw_movies
    UNION ALL SELECT category, 'vote_count', vote_count::VARCHAR FROM raw_movies
    UNION ALL SELECT category, 'overview', overview FROM raw_movies
    UNION ALL SELECT category, 'original_language', original_language FROM raw_movies
    UNION ALL SELECT category, 'genre_ids', genre_ids FROM raw_movies
),
counted AS (
    SELECT category, column_name, nullif(content, '') AS present,
           count(nullif(content, '')) OVER (PARTITION BY category, column_name, content) AS frequency
    FROM cells
)
SELECT category, column_name, count(*) AS row_count, count(*) - count(present) AS missing,
       count(DISTINCT present) AS distinct_values, max(frequency) AS top_count
FROM counted
GROUP BY ALL
