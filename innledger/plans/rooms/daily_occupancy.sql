WITH nights AS (
    SELECT DISTINCT room_id, room_type,
        unnest(range(checkin_date::DATE, checkout_date::DATE, INTERVAL 1 DAY))::DATE AS night
    FROM reservations JOIN rooms USING (room_id)
), calendar AS (
    SELECT room_type, total_rooms,
        unnest((SELECT generate_series(min(night), max(night), INTERVAL 1 DAY) FROM nights))::DATE
            AS night
    FROM (SELECT room_type, count(*) AS total_rooms FROM rooms GROUP BY ALL)
)
SELECT night, room_type, total_rooms, count(room_id) AS occupied_rooms,
    count(room_id) / total_rooms AS occupancy_rate
FROM calendar LEFT JOIN nights USING (night, room_type)
GROUP BY night, room_type, total_rooms
