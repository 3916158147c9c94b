SELECT held.reservation_id AS earlier_id, later_id, room_id,
    greatest(epoch_us(least(b, held.checkout_date)) - epoch_us(greatest(a, held.checkin_date)), 0)
        // 1000000 AS overlap_seconds
FROM (SELECT reservation_id AS later_id, room_id, checkin_date AS a, checkout_date AS b
    FROM reservations)
JOIN reservations held USING (room_id)
WHERE held.reservation_id < later_id
    AND (held.checkin_date <= a AND a < held.checkout_date
        OR held.checkin_date < b AND b <= held.checkout_date
        OR a <= held.checkin_date AND held.checkout_date <= b)
