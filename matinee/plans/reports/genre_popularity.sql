-- Watches per genre, and the mean rating over those watches rounded half away from zero.
WITH totals AS (
    SELECT genre, count(*) AS total_watches,
           (sum(vote_average) * 100)::HUGEINT AS points, count(vote_average) AS rated
    FROM watch_sessions JOIN movies USING (movie_id)
    GROUP BY ALL
)
SELECT genre, total_watches, sign(points) * ((2 * abs(points) + rated) // (2 * rated)) / 100 AS avg_rating
FROM totals
ORDER BY total_watches DESC, genre NULLS LAST
