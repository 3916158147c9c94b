SELECT seq, q.room_id, count(reservation_id) AS room_count, min(reservation_id) AS first_conflict_id
FROM (SELECT DISTINCT seq, room_id, checkin_date AS a, checkout_date AS b
    FROM reservation_requests) q
LEFT JOIN reservations held ON held.room_id = q.room_id
    AND (held.checkin_date <= a AND a < held.checkout_date
        OR held.checkin_date < b AND b <= held.checkout_date
        OR a <= held.checkin_date AND held.checkout_date <= b)
GROUP BY ALL
