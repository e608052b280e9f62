-- Each film's move between consecutive charts of a feed.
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
entries AS (
    SELECT *
    FROM records
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY category, crawl_date, id ORDER BY page, response_id, place) = 1
),
ranks AS (
    SELECT category, crawl_date, id AS movie_id,
           dense_rank() OVER (PARTITION BY category ORDER BY crawl_date) AS chart,
           row_number() OVER (PARTITION BY category, crawl_date ORDER BY page, response_id, place) AS chart_rank
    FROM entries
),
compared AS (
    SELECT category, chart, movie_id, chart_rank, previous_rank
    FROM ranks
    FULL JOIN (SELECT category, chart + 1 AS chart, movie_id, chart_rank AS previous_rank FROM ranks)
        USING (category, chart, movie_id)
)
SELECT category, crawl_date, movie_id, chart_rank, previous_rank,
       CASE WHEN previous_rank IS NULL THEN 'entered' WHEN chart_rank IS NULL THEN 'left'
            WHEN chart_rank < previous_rank THEN 'up' WHEN chart_rank > previous_rank THEN 'down'
            ELSE 'same' END AS move
FROM compared JOIN (SELECT DISTINCT category, chart, crawl_date FROM ranks) USING (category, chart)
WHERE chart > 1
