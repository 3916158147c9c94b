SELECT reservation_id, customer_id, room_id, TIMESTAMP '$now' AS as_of
FROM reservations
WHERE checkin_date <= as_of AND as_of < checkout_date
