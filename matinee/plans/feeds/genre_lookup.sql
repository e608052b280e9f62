-- The newest English genre list; the last entry of an id wins.
WITH newest AS (
    SELECT json_extract(CASE WHEN status = 200 AND json_valid(body) THEN body END, '$.genres[*]') AS entries
    FROM genre_responses
    WHERE language = 'en-US'
    ORDER BY response_id DESC
    LIMIT 1
),
genres AS (
    SELECT (entry ->> 'id')::INTEGER AS genre_id, entry ->> 'name' AS name
    FROM (SELECT unnest(entries) AS entry, generate_subscripts(entries, 1) AS place FROM newest)
    WHERE genre_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY genre_id ORDER BY place DESC) = 1
)
SELECT * FROM genres
