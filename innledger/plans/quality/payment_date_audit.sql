SELECT payment_id, reservation_id, payment_date, reservation_date,
    (epoch_us(payment_date) - epoch_us(reservation_date)) // 1000000 AS offset_seconds
FROM payments JOIN reservations USING (reservation_id)
WHERE payment_date <> reservation_date
