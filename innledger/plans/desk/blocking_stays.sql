WITH wanted AS (SELECT TIMESTAMP '2026-01-09 12:00:00' AS a, TIMESTAMP '2026-01-12 12:00:00' AS b)
SELECT reservation_id, room_id, checkin_date, checkout_date
FROM reservations held
JOIN wanted ON (held.checkin_date <= a AND a < held.checkout_date
    OR held.checkin_date < b AND b <= held.checkout_date
    OR a <= held.checkin_date AND held.checkout_date <= b)
