-- One enriched row per film, with the genre taken from its feed.
WITH films AS (
    SELECT * REPLACE (
        if(isnan(vote_average), NULL, vote_average) AS vote_average,
        if(isnan(popularity), NULL, popularity) AS popularity
    )
    FROM raw_movies
    WHERE id IS NOT NULL AND title <> ''
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY source_order) = 1
)
SELECT id AS movie_id, title,
       CASE category WHEN 'popular' THEN 'Action' WHEN 'top_rated' THEN 'Drama'
            WHEN 'now_playing' THEN 'Thriller' WHEN 'upcoming' THEN 'Adventure' ELSE 'Other' END AS genre,
       CASE WHEN regexp_full_match(release_date, '\d{4}-\d\d-\d\d')
            THEN coalesce(year(try_cast(release_date AS DATE)), 0) ELSE 0 END::INTEGER AS release_year,
       vote_average, vote_count, popularity,
       CASE WHEN popularity >= quantile_cont(popularity::DOUBLE, 0.66) OVER () THEN 'High'
            WHEN popularity >= quantile_cont(popularity::DOUBLE, 0.33) OVER () THEN 'Medium'
            ELSE 'Low' END AS popularity_tier,
       CASE WHEN vote_average >= 8 THEN 'Excellent' WHEN vote_average >= 6.5 THEN 'Good'
            WHEN vote_average >= 5 THEN 'Average' ELSE 'Poor' END AS rating_category,
       original_language, category
FROM films
