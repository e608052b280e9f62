-- Each viewer's seeded hour, drawn from a list that holds every hour as often as it weighs.
WITH weights AS (
    SELECT unnest(range(24)) AS hour,
           unnest([1, 1, 1, 1, 1, 1, 2, 3, 3, 3, 3, 3, 4, 4, 4, 4, 5, 5, 8, 10, 10, 9, 7, 4]) AS weight
),
tickets AS (
    SELECT hour, row_number() OVER (ORDER BY hour) - 1 AS ticket
    FROM (SELECT hour, unnest(range(weight)) FROM weights)
)
SELECT user_id, hour::INTEGER AS assigned_hour
FROM users
JOIN tickets ON ticket = ('0x' || left(md5(concat('42:hour:', user_id)), 8))::BIGINT * 97 // 4294967296
