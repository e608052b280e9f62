-- Every session, without its viewer if that account no longer exists.
SELECT * REPLACE (if(erased, NULL, user_id) AS user_id)
FROM (
    SELECT DISTINCT *, user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM users) AS erased
    FROM watch_sessions
)
