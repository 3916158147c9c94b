SELECT seq, coalesce(q.payment_date, reservation_date) AS payment_date,
    q.payment_date IS NOT NULL AS supplied
FROM (SELECT DISTINCT * FROM payment_requests) q
LEFT JOIN reservations USING (reservation_id)
