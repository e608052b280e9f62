-- Session times moved back by each viewer's seeded offset.
SELECT session_id, user_id,
       strftime(
           watched_at
           - to_days((('0x' || left(md5(concat('42:days:', user_id)), 8))::BIGINT * 91 // 4294967296)::INTEGER)
           - to_hours(('0x' || left(md5(concat('42:hours:', user_id)), 8))::BIGINT * 24 // 4294967296)
           - to_minutes(('0x' || left(md5(concat('42:minutes:', user_id)), 8))::BIGINT * 60 // 4294967296),
           '%Y-%m-%d %H:%M:%S'
       ) AS shifted_at
FROM watch_sessions
