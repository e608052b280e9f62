-- Each page's first usable response among its first three, or else the last of those.
WITH responses AS (
    SELECT *,
           status = 200
           AND json_type(CASE WHEN json_valid(body) THEN body END) IS NOT DISTINCT FROM 'OBJECT' AS usable
    FROM feed_pages
),
tried AS (
    SELECT *, row_number() OVER (PARTITION BY crawl_date, category, page ORDER BY response_id) AS attempt
    FROM responses
    QUALIFY attempt <= 3
)
SELECT crawl_date, category, page, attempt::INTEGER AS attempts, response_id, status, usable AS landed,
       CASE WHEN usable THEN body END AS body
FROM tried
QUALIFY row_number() OVER (
    PARTITION BY crawl_date, category, page ORDER BY usable DESC, CASE WHEN usable THEN attempt ELSE -attempt END
) = 1
