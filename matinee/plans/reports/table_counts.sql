-- The number of rows in each of the three tables.
SELECT *
FROM (VALUES
    ('movies', (SELECT count(*) FROM movies)),
    ('users', (SELECT count(*) FROM users)),
    ('watch_sessions', (SELECT count(*) FROM watch_sessions))
) counts (table_name, total)
