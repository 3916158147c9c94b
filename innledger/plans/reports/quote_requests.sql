SELECT seq,
    (number_of_stay * price_per_night::DECIMAL(22, 2))::DECIMAL(22, 2) AS room_amount,
    (number_of_stay * services.price::DECIMAL(22, 2))::DECIMAL(22, 2) AS service_amount,
    (number_of_stay * reservationitems.price::DECIMAL(22, 2))::DECIMAL(22, 2) AS item_amount,
    (room_amount + service_amount + item_amount)::DECIMAL(22, 2) AS total_amount
FROM (SELECT DISTINCT * FROM reservation_requests)
LEFT JOIN rooms USING (room_id)
LEFT JOIN services USING (service_id)
LEFT JOIN reservationitems USING (reservation_item_id)
