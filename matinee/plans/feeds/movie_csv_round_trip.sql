-- The raw film table as it comes back from CSV, where empty text and NaN are null.
SELECT source_order, nullif(category, '') AS category, id, nullif(title, '') AS title,
       nullif(release_date, '') AS release_date, if(isnan(popularity), NULL, popularity) AS popularity,
       if(isnan(vote_average), NULL, vote_average) AS vote_average, vote_count, nullif(overview, '') AS overview,
       nullif(original_language, '') AS original_language, nullif(genre_ids, '') AS genre_ids
FROM raw_movies
