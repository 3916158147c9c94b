WITH paid AS (
    SELECT reservation_id, count(payment_id) AS payment_count, coalesce(sum(amount), 0) AS paid,
        coalesce(arg_min(amount, payment_id), 0) AS first_amount
    FROM reservations LEFT JOIN payments USING (reservation_id)
    GROUP BY ALL
)
SELECT reservation_id, customer_id,
    CASE payment_count WHEN 0 THEN 'unpaid' ELSE 'paid_again' END AS status,
    payment_count, paid::DECIMAL(22, 2) AS paid_amount,
    (number_of_stay * (price_per_night + services.price + reservationitems.price)::DECIMAL(22,
        2))::DECIMAL(22, 2) AS list_amount,
    (paid - first_amount)::DECIMAL(22, 2) AS excess_amount
FROM paid
JOIN reservations USING (reservation_id)
LEFT JOIN rooms USING (room_id)
LEFT JOIN services USING (service_id)
LEFT JOIN reservationitems USING (reservation_item_id)
WHERE payment_count <> 1
