-- DuckDB divides decimals as doubles, so averages are taken in integers, halves away from zero.
WITH rated AS (
    SELECT room_id, count(*) AS n, sum(rating) AS points
    FROM (SELECT DISTINCT * FROM reviews WHERE rating IS NOT NULL)
    JOIN reservations USING (reservation_id)
    GROUP BY ALL
)
SELECT room_id, n AS rating_count,
    ((sign(points) * ((20000 * abs(points) + n) // (2 * n)))::BIGINT * 0.0001)::DECIMAL(14, 4)
        AS average_rating
FROM rated
