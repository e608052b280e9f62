-- Each film's first record of its latest crawl, and when it was first seen.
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
)
SELECT id AS movie_id, crawl_date, category, title, vote_average, vote_count, popularity,
       min(crawl_date) OVER (PARTITION BY id) AS first_seen
FROM records
WHERE id IS NOT NULL AND title <> ''
QUALIFY row_number() OVER (PARTITION BY id ORDER BY crawl_date DESC, feed, category, page, response_id, place) = 1
