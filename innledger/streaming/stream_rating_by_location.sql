-- DuckDB divides decimals as doubles, so averages are taken in integers, halves away from zero.
WITH places AS (
    SELECT reservation_id,
        min(reservation_location) OVER (PARTITION BY lower(strip_accents(rtrim(reservation_location,
            ' ')))) AS label
    FROM reservations
), rated AS (
    SELECT label, count(*) AS n, sum(rating) AS points
    FROM (SELECT DISTINCT * FROM reviews) JOIN customers USING (customer_id)
    JOIN places USING (reservation_id)
    WHERE rating IS NOT NULL AND strlen(comments) <= 65535
    GROUP BY ALL
)
SELECT label AS reservation_location, n AS review_count,
    ((sign(points) * ((20000 * abs(points) + n) // (2 * n)))::BIGINT * 0.0001)::DECIMAL(14, 4)
        AS average_rating
FROM rated
