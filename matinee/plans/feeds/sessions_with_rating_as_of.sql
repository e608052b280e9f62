-- Each session with its film's scores from the latest crawl up to its date.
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
)
SELECT session_id, movie_id, watched_at, crawl_date, vote_average, popularity
FROM watch_sessions
LEFT JOIN observed ON id = movie_id AND crawl_date <= watched_at::DATE
QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY crawl_date DESC) = 1
