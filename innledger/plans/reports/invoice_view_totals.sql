WITH booked AS (
    SELECT customer_id, count(*) AS reservation_count
    FROM reservations
    JOIN rooms USING (room_id)
    JOIN services USING (service_id)
    JOIN reservationitems USING (reservation_item_id)
    GROUP BY ALL
)
SELECT customer_id, count(*) AS payment_count, reservation_count,
    sum(reservation_count)::BIGINT AS view_rows, sum(amount)::DECIMAL(22, 2) AS paid_amount,
    sum(amount::DECIMAL(22, 2) * reservation_count) AS view_amount,
    sum(amount::DECIMAL(22, 2) * (reservation_count - 1)) AS overstated_amount
FROM payments JOIN booked USING (customer_id) JOIN customers USING (customer_id)
GROUP BY customer_id, reservation_count
