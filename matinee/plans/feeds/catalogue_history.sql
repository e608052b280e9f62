-- The versions of each film's title and rating, with their dates of validity.
WITH bodies AS (
    SELECT crawl_date, category, page, response_id,
           coalesce(list_position(['popular', 'top_rated', 'now_playing', 'upcoming'], category), 5) AS feed,
           json_extract(CASE WHEN json_valid(body) THEN body END, '$.results[*]') AS results
    FROM feed_pages
    WHERE status = 200
),
records AS (
    SELECT *, (record ->> 'id')::BIGINT AS id, record ->> 'title' AS title,
           (record ->> 'vote_average')::DOUBLE AS vote_average,
           (record ->> 'vote_count')::INTEGER AS vote_count,
           (record ->> 'popularity')::DOUBLE AS popularity
    FROM (
        SELECT * EXCLUDE (results), unnest(results) AS record, generate_subscripts(results, 1) AS place
        FROM bodies
    )
),
observed AS (
    SELECT *
    FROM records
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, crawl_date ORDER BY response_id, place) = 1
),
changes AS (
    SELECT *
    FROM observed
    WINDOW film AS (PARTITION BY id ORDER BY crawl_date)
    QUALIFY row_number() OVER film = 1 OR title IS DISTINCT FROM lag(title) OVER film
        OR vote_average IS DISTINCT FROM lag(vote_average) OVER film
)
SELECT id AS movie_id, (row_number() OVER film)::INTEGER AS version, title, vote_average,
       crawl_date AS valid_from, lead(crawl_date) OVER film AS valid_to
FROM changes
WINDOW film AS (PARTITION BY id ORDER BY crawl_date)
