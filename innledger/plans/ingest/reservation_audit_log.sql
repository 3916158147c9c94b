SELECT row_number() OVER (ORDER BY reservation_id) AS log_id,
    'Room Reserved - Reservation ID: ' || reservation_id || ', Room ID: ' || room_id AS log_details,
    'Room Reserved' AS msg, TIMESTAMP '$now' AS log_timestamp
FROM reservations
