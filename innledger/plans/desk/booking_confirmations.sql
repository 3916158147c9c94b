SELECT reservation_id,
    'Room Reserved - Reservation ID: ' || reservation_id || ', Room ID: ' || room_id AS log_details
FROM reservations
