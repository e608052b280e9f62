-- Each genre's daily sessions against the same weekday of the four weeks before.
WITH daily AS (
    SELECT genre, watched_at::DATE AS watch_date, count(*) AS n
    FROM watch_sessions JOIN movies USING (movie_id)
    WHERE watched_at IS NOT NULL AND genre IS NOT NULL
    GROUP BY ALL
),
calendar AS (
    SELECT genre, first_date, unnest(generate_series(first_date, last_date, INTERVAL 1 DAY))::DATE AS watch_date
    FROM (SELECT DISTINCT genre, min(watch_date) OVER () AS first_date, max(watch_date) OVER () AS last_date FROM daily)
),
compared AS (
    SELECT genre, watch_date, coalesce(n, 0) AS sessions, avg(coalesce(n, 0)) OVER earlier AS baseline
    FROM calendar LEFT JOIN daily USING (genre, watch_date)
    WINDOW earlier AS (
        PARTITION BY genre, dayofweek(watch_date) ORDER BY watch_date ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING
    )
    QUALIFY watch_date >= first_date + 28
)
SELECT *, CASE WHEN sessions >= 10 AND sessions >= 2 * baseline THEN 'spike'
               WHEN baseline >= 10 AND baseline >= 2 * sessions THEN 'drop' ELSE 'normal' END AS signal
FROM compared
WHERE sessions > 0 OR baseline > 0
