-- Films that share a release year and a title, apart from case and spacing.
SELECT movie_id, min(movie_id) OVER same AS main_movie_id, count(*) OVER same AS listings
FROM movies
WHERE release_year <> 0 AND trim(title, ' ') <> ''
WINDOW same AS (PARTITION BY release_year, regexp_replace(trim(lower(title), ' '), ' +', ' ', 'g'))
QUALIFY listings > 1
