-- Every session in its newest version, and how that differs from the log.
WITH sessions AS (SELECT DISTINCT * FROM watch_sessions),
latest AS (
    SELECT * EXCLUDE (update_no)
    FROM session_updates
    QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY update_no DESC) = 1
),
changed AS (FROM latest EXCEPT FROM sessions)
SELECT *, CASE WHEN session_id IN (SELECT session_id FROM sessions) THEN 'updated' ELSE 'inserted' END AS action
FROM changed
UNION ALL
SELECT *, 'unchanged' FROM sessions ANTI JOIN changed USING (session_id)
