SELECT seq, reservation_id, payment_date, 'date_mismatch' AS status, 'payment_date' AS column_name,
    '45000' AS sqlstate, 'Reservation date must match payment date' AS message
FROM (SELECT DISTINCT * FROM payment_requests) q
JOIN reservations USING (reservation_id)
WHERE payment_date <> reservation_date
