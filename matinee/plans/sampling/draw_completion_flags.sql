-- A seeded flag for each session, true with its rule-based chance of completion.
SELECT session_id,
       CASE WHEN m.movie_id IS NULL THEN 0.8 ELSE least(vote_average::DOUBLE / 10 + 0.2, 0.9) END AS probability,
       ('0x' || left(md5(concat('42:flag:', session_id)), 8))::BIGINT / 4294967296 < probability AS flag
FROM watch_sessions s LEFT JOIN movies m ON m.movie_id = s.movie_id
