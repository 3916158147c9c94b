SELECT seq, reservation_id, room_id, service_id, reservation_item_id, number_of_stay
FROM (SELECT DISTINCT * FROM payment_requests) q
LEFT JOIN reservations USING (reservation_id)
