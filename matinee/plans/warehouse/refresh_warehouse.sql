-- Films, watches and mean rating per genre after a full run from the feed pages.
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
extracted AS (
    SELECT *
    FROM records
    QUALIFY row_number() OVER (PARTITION BY crawl_date, category, id ORDER BY page, response_id, place) = 1
),
films AS (
    SELECT id AS movie_id,
           CASE category WHEN 'popular' THEN 'Action' WHEN 'top_rated' THEN 'Drama'
                WHEN 'now_playing' THEN 'Thriller' WHEN 'upcoming' THEN 'Adventure' ELSE 'Other' END AS genre,
           try_cast(try_cast(record ->> 'vote_average' AS DECIMAL(20, 2)) AS DECIMAL(4, 2)) AS rating
    FROM extracted
    WHERE id IS NOT NULL AND title <> ''
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY crawl_date DESC, feed, category, page, response_id, place) = 1
),
sessions AS (
    SELECT DISTINCT session_id, movie_id
    FROM watch_sessions
    WHERE user_id IS NULL OR user_id IN (SELECT user_id FROM users)
),
totals AS (
    SELECT genre, count(DISTINCT movie_id) AS films, count(session_id) AS total_watches,
           (100 * sum(rating) FILTER (session_id IS NOT NULL))::HUGEINT AS points,
           count(rating) FILTER (session_id IS NOT NULL) AS rated
    FROM films LEFT JOIN sessions USING (movie_id)
    GROUP BY ALL
)
SELECT genre, films, total_watches, sign(points) * ((2 * abs(points) + rated) // (2 * rated)) / 100 AS avg_rating
FROM totals
