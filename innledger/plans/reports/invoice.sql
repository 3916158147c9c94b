SELECT first_name AS FirstName, last_name AS LastName, email, phone_number AS PhoneNumber,
    room_type AS RoomType, price_per_night AS RoomPrice, number_of_stay AS NumberOfStay,
    service_name AS Services, services.price AS ServicesPrices,
    reservation_item_name AS AddititionsNames, reservationitems.price AS AddititionsPrice,
    amount AS TotalAmount
FROM (FROM customers WHERE customer_id = 1)
JOIN reservations USING (customer_id)
JOIN rooms USING (room_id)
JOIN services USING (service_id)
JOIN reservationitems USING (reservation_item_id)
JOIN payments USING (customer_id)
