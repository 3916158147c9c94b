SELECT seq, payment_date, reservation_date,
    coalesce(payment_date = reservation_date, true) AS accepted
FROM (SELECT DISTINCT * FROM payment_requests) q
LEFT JOIN reservations USING (reservation_id)
