-- Each line of the export as typed columns, or else the first problem with it.
WITH split AS (
    SELECT line_no,
           regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),){9}') AS well_formed,
           [
               nullif(CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
               FOR field IN regexp_extract_all(line || ',', '("([^"]|"")*"|[^",]*),', 1)
           ] AS fields
    FROM session_lines
    WHERE line <> '' AND NOT starts_with(line, 'session_id')
),
typed AS (
    SELECT *, [regexp_extract(field, '^(-?[0-9]+)(\.0)?$', 1) FOR field IN fields] AS digits,
           try_cast(digits[1] AS BIGINT) AS session_id,
           try_cast(digits[2] AS BIGINT) AS user_id,
           try_cast(digits[3] AS BIGINT) AS movie_id,
           try_strptime(fields[4], '%Y-%m-%d %H:%M:%S') AS watched_at,
           try_cast(digits[5] AS INTEGER) AS watch_duration_mins,
           CASE lower(fields[6]) WHEN 'true' THEN true WHEN 'false' THEN false END AS completed,
           try_cast(digits[7] AS INTEGER) AS watch_hour,
           fields[8] AS watch_day,
           fields[9] AS watch_month
    FROM split
),
judged AS (
    SELECT * EXCLUDE (well_formed, fields, digits),
           CASE WHEN NOT well_formed THEN 'layout'
                WHEN session_id IS NULL THEN 'session_id'
                WHEN user_id IS NULL AND fields[2] IS NOT NULL THEN 'user_id'
                WHEN movie_id IS NULL AND fields[3] IS NOT NULL THEN 'movie_id'
                WHEN watched_at::VARCHAR IS DISTINCT FROM fields[4] THEN 'watched_at'
                WHEN watch_duration_mins IS NULL AND fields[5] IS NOT NULL THEN 'watch_duration_mins'
                WHEN completed IS NULL AND fields[6] IS NOT NULL THEN 'completed'
                WHEN watch_hour IS NULL AND fields[7] IS NOT NULL THEN 'watch_hour'
                WHEN length(rtrim(watch_day, ' ')) > 10 THEN 'watch_day'
                WHEN length(rtrim(watch_month, ' ')) > 10 THEN 'watch_month' END AS problem
    FROM typed
)
SELECT * FROM judged WHERE problem IS NULL
UNION ALL BY NAME
SELECT line_no, problem FROM judged WHERE problem IS NOT NULL
