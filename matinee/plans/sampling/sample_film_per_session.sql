-- Each session with a film drawn uniformly from the catalogue.
WITH films AS (SELECT movie_id AS sampled_movie_id, row_number() OVER (ORDER BY movie_id) - 1 AS ticket FROM movies),
drawn AS (
    SELECT session_id, movie_id,
           ('0x' || left(md5(concat('42:film:', session_id)), 8))::BIGINT
               * (SELECT count(*) FROM movies) // 4294967296 AS ticket
    FROM watch_sessions
)
SELECT session_id, movie_id, sampled_movie_id
FROM drawn LEFT JOIN films USING (ticket)
