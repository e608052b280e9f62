-- Each viewer's seeded cohort and start day.
SELECT user_id,
       ['A', 'B', 'C', 'D', 'E'][1 + ('0x' || left(md5(concat('42:cohort:', user_id)), 8))::BIGINT * 5 // 4294967296] AS cohort,
       (('0x' || left(md5(concat('42:start_day:', user_id)), 8))::BIGINT * 91 // 4294967296)::INTEGER AS start_day
FROM users
