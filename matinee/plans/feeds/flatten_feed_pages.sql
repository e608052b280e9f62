-- Every film record, numbered in each crawl's order of arrival.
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
SELECT crawl_date,
       row_number() OVER (PARTITION BY crawl_date ORDER BY feed, category, page, response_id, place) AS source_order,
       category, page, id, title, record ->> 'release_date' AS release_date, popularity, vote_average, vote_count,
       record ->> 'overview' AS overview, record ->> 'original_language' AS original_language,
       (record -> 'genre_ids')::INTEGER[] AS genre_ids
FROM records
