-- Active viewers of each starting month in every later month.
WITH visits AS (
    SELECT user_id, watched_at, date_trunc('month', min(watched_at) OVER (PARTITION BY user_id))::DATE AS cohort_month
    FROM watch_sessions
    WHERE user_id IS NOT NULL AND watched_at IS NOT NULL
),
cohorts AS (SELECT cohort_month, count(DISTINCT user_id) AS cohort_size FROM visits GROUP BY ALL)
SELECT cohort_month, date_diff('month', cohort_month, watched_at)::INTEGER AS months_later,
       count(DISTINCT user_id) AS active_viewers, cohort_size, active_viewers / cohort_size AS retention
FROM visits JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, months_later, cohort_size
