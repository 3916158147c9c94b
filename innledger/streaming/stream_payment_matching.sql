SELECT 'reservations' AS table_name, reservation_id AS row_key, reservation_id, customer_id,
    reservation_date AS event_time
FROM reservations r
WHERE NOT EXISTS (FROM payments p WHERE p.reservation_id = r.reservation_id
    AND payment_date = reservation_date)
UNION ALL
SELECT 'payments', payment_id, reservation_id, customer_id, payment_date
FROM payments p
WHERE NOT EXISTS (FROM reservations r WHERE p.reservation_id = r.reservation_id
    AND payment_date = reservation_date)
