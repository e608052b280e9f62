-- Per column, the logged values that the delivery would fill in, clear or alter.
WITH sessions AS (SELECT DISTINCT * FROM watch_sessions),
latest AS (
    SELECT * EXCLUDE (update_no)
    FROM session_updates
    QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY update_no DESC) = 1
),
logged AS (
    FROM (SELECT COLUMNS(*)::VARCHAR FROM sessions)
    UNPIVOT INCLUDE NULLS (was FOR column_name IN (COLUMNS(* EXCLUDE session_id)))
),
delivered AS (
    FROM (SELECT COLUMNS(*)::VARCHAR FROM latest)
    UNPIVOT INCLUDE NULLS (becomes FOR column_name IN (COLUMNS(* EXCLUDE session_id)))
)
SELECT column_name,
       CASE WHEN was IS NULL THEN 'filled' WHEN becomes IS NULL THEN 'cleared' ELSE 'altered' END AS change,
       count(*) AS sessions
FROM logged JOIN delivered USING (session_id, column_name)
WHERE was IS DISTINCT FROM becomes
GROUP BY ALL
