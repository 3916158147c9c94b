WITH requests AS (
    SELECT DISTINCT seq, room_id, room_type, price_per_night, checkin_date AS a, checkout_date AS b
    FROM reservation_requests JOIN rooms USING (room_id)
    WHERE checkin_date < checkout_date
), taken AS (
    SELECT DISTINCT seq, held.room_id
    FROM requests
    JOIN (FROM reservations JOIN rooms USING (room_id)) held ON held.room_type = requests.room_type
        AND (held.checkin_date <= a AND a < held.checkout_date
            OR held.checkin_date < b AND b <= held.checkout_date
            OR a <= held.checkin_date AND held.checkout_date <= b)
), offers AS (
    SELECT DISTINCT ON (seq) seq, rooms.room_id AS offered_room_id,
        (rooms.price_per_night - requests.price_per_night)::DECIMAL(12, 2) AS price_difference
    FROM requests JOIN rooms USING (room_type)
    WHERE NOT EXISTS (FROM taken WHERE taken.seq = requests.seq AND taken.room_id = rooms.room_id)
    ORDER BY seq, rooms.price_per_night, rooms.room_id
)
SELECT seq, room_id, offered_room_id, price_difference
FROM requests JOIN taken USING (seq, room_id) LEFT JOIN offers USING (seq)
