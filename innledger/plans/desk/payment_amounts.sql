SELECT seq, reservation_id, q.amount AS supplied_amount,
    (number_of_stay * (price_per_night + services.price + reservationitems.price)::DECIMAL(22,
        2))::DECIMAL(22, 2) AS amount
FROM (SELECT DISTINCT * FROM payment_requests) q
LEFT JOIN reservations USING (reservation_id)
LEFT JOIN rooms USING (room_id)
LEFT JOIN services USING (service_id)
LEFT JOIN reservationitems USING (reservation_item_id)
