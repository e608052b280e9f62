-- The runs of consecutive pages without a usable response.
WITH responses AS (
    SELECT *,
           status = 200
           AND json_type(CASE WHEN json_valid(body) THEN body END) IS NOT DISTINCT FROM 'OBJECT' AS usable
    FROM feed_pages
),
expected AS (
    SELECT crawl_date, category, unnest(generate_series(1, max(page))) AS page
    FROM feed_pages
    GROUP BY crawl_date, category
),
missing AS (
    SELECT crawl_date, category, page, count(response_id) AS failures,
           page - row_number() OVER (PARTITION BY crawl_date, category ORDER BY page) AS run
    FROM expected LEFT JOIN responses USING (crawl_date, category, page)
    GROUP BY crawl_date, category, page
    HAVING count(*) FILTER (usable) = 0
)
SELECT crawl_date, category, min(page)::INTEGER AS first_page, max(page)::INTEGER AS last_page,
       sum(failures)::BIGINT AS failed_responses
FROM missing
GROUP BY crawl_date, category, run
