-- DuckDB divides decimals as doubles, so averages are taken in integers, halves away from zero.
WITH rated AS (
    SELECT min(reservation_location) AS label, sum(rating) AS points, count(*) AS n
    FROM (SELECT DISTINCT * FROM reviews WHERE rating IS NOT NULL)
    JOIN reservations USING (reservation_id)
    GROUP BY lower(strip_accents(rtrim(reservation_location, ' ')))
)
SELECT label AS Location,
    ((sign(points) * ((20000 * abs(points) + n) // (2 * n)))::BIGINT * 0.0001)::DECIMAL(14, 4)
        AS Average_point
FROM rated
ORDER BY 2 DESC, 1
