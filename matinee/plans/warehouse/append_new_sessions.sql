-- The log once, followed by the first version of each delivered session that is new.
SELECT DISTINCT *, false AS appended FROM watch_sessions
UNION ALL
SELECT * EXCLUDE (update_no), true
FROM session_updates ANTI JOIN watch_sessions USING (session_id)
QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY update_no) = 1
