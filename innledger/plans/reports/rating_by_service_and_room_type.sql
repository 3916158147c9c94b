-- DuckDB divides decimals as doubles, so averages are taken in integers, halves away from zero.
WITH sums AS (
    SELECT service_id, room_type, sum(rating) AS points, count(*) AS n
    FROM (SELECT DISTINCT * FROM reviews WHERE rating IS NOT NULL)
    JOIN reservations USING (reservation_id)
    JOIN rooms USING (room_id)
    JOIN services USING (service_id)
    GROUP BY GROUPING SETS ((service_id, room_type), service_id, room_type)
), means AS (
    SELECT *,
        ((sign(points) * ((20000 * abs(points) + n) // (2 * n)))::BIGINT * 0.0001)::DECIMAL(14, 4)
            AS mean
    FROM sums
)
SELECT pair.service_id, pair.room_type, service_name, pair.n AS review_count,
    pair.mean AS average_rating, service.mean AS service_average, kind.mean AS room_type_average
FROM means pair
JOIN services USING (service_id)
JOIN means service ON service.service_id = pair.service_id AND service.room_type IS NULL
JOIN means kind ON kind.room_type = pair.room_type AND kind.service_id IS NULL
