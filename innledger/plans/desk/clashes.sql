SELECT DISTINCT seq, room_id, a AS requested_checkin, b AS requested_checkout,
    reservation_id, held.checkin_date, held.checkout_date
FROM (SELECT seq, room_id, checkin_date AS a, checkout_date AS b FROM reservation_requests)
JOIN reservations held USING (room_id)
WHERE held.checkin_date <= a AND a < held.checkout_date
    OR held.checkin_date < b AND b <= held.checkout_date
    OR a <= held.checkin_date AND held.checkout_date <= b
