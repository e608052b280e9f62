-- The first twenty rows of the extract.
SELECT * FROM raw_movies ORDER BY source_order LIMIT 20
