SELECT DISTINCT seq, room_id, reservation_id, customer_id, checkin_date, checkout_date
FROM (SELECT seq, room_id, checkin_date AS a, checkout_date AS b FROM reservation_requests)
JOIN reservations USING (room_id)
WHERE checkin_date <= a AND a < checkout_date
    OR checkin_date < b AND b <= checkout_date
    OR a <= checkin_date AND checkout_date <= b
