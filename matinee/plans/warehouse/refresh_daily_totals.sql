-- Daily totals per film over every session in its newest version.
WITH latest AS (
    SELECT * EXCLUDE (update_no)
    FROM session_updates
    QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY update_no DESC) = 1
),
sessions AS (FROM latest UNION SELECT * FROM watch_sessions ANTI JOIN latest USING (session_id))
SELECT watched_at::DATE AS watch_date, movie_id, count(*) AS sessions, count(*) FILTER (completed) AS completed_count,
       coalesce(sum(watch_duration_mins), 0)::BIGINT AS total_mins
FROM sessions
GROUP BY ALL
