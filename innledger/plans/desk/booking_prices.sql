-- DuckDB divides decimals as doubles, so averages are taken in integers, halves away from zero.
WITH priced AS (
    SELECT reservation_id, (price_per_night + services.price + reservationitems.price)::DECIMAL(22,
        2) AS nightly_price,
        (number_of_stay * nightly_price)::DECIMAL(22, 2) AS list_amount,
            (list_amount * 100)::HUGEINT AS cents,
        greatest(checkout_date::DATE - checkin_date::DATE, 0) AS n
    FROM reservations
    LEFT JOIN rooms USING (room_id)
    LEFT JOIN services USING (service_id)
    LEFT JOIN reservationitems USING (reservation_item_id)
)
SELECT reservation_id, nightly_price, list_amount,
    ((sign(cents) * ((2 * abs(cents) + n) // (2 * nullif(n, 0))))::DECIMAL(22,
        0) * 0.01)::DECIMAL(22, 2)
        AS per_night_stayed
FROM priced
