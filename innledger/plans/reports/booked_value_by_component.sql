WITH parts AS (
    SELECT year(reservation_date)::INT AS booking_year, number_of_stay,
        unnest(['room', 'service', 'item']) AS component,
        unnest([room_id, service_id, reservation_item_id]) AS component_id,
        unnest([price_per_night, services.price, reservationitems.price]) AS nightly
    FROM reservations
    JOIN rooms USING (room_id)
    JOIN services USING (service_id)
    JOIN reservationitems USING (reservation_item_id)
)
SELECT booking_year, component, component_id, count(*) AS reservation_count,
    sum(number_of_stay)::BIGINT AS nights,
    sum(number_of_stay * nightly::DECIMAL(22, 2))::DECIMAL(22, 2) AS booked_value
FROM parts
GROUP BY ALL
