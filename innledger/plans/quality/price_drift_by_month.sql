WITH priced AS (
    SELECT reservation_id,
        number_of_stay * (price_per_night + services.price + reservationitems.price)::DECIMAL(22, 2)
            AS due
    FROM reservations
    JOIN rooms USING (room_id)
    JOIN services USING (service_id)
    JOIN reservationitems USING (reservation_item_id)
)
SELECT date_trunc('month', payment_date)::DATE AS payment_month, count(*) AS payment_count,
    count(*) - count(due) AS unpriced_count, count(*) FILTER (amount <> due) AS changed_count,
    coalesce(sum(amount) FILTER (due IS NOT NULL), 0)::DECIMAL(22, 2) AS stored_amount,
    coalesce(sum(due), 0)::DECIMAL(22, 2) AS current_amount,
    coalesce(sum(due - amount), 0)::DECIMAL(22, 2) AS drift
FROM payments LEFT JOIN priced USING (reservation_id)
GROUP BY ALL
