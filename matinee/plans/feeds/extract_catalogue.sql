-- Each film's first record in each feed of each crawl.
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
SELECT crawl_date, category, id, title,
       try_cast(regexp_extract(record ->> 'release_date', '^\d{4}-\d\d-\d\d$') AS DATE) AS release_date,
       popularity, vote_average, vote_count,
       record ->> 'overview' AS overview, record ->> 'original_language' AS original_language
FROM records
QUALIFY row_number() OVER (PARTITION BY crawl_date, category, id ORDER BY page, response_id, place) = 1
