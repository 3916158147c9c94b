SELECT reservation_id, first_name, last_name, room_number, room_type, service_name,
    reservation_item_name, checkin_date, checkout_date
FROM reservations
JOIN customers USING (customer_id)
JOIN rooms USING (room_id)
JOIN services USING (service_id)
JOIN reservationitems USING (reservation_item_id)
