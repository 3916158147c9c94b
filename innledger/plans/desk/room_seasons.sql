SELECT room_id, min(checkin_date) AS first_checkin, max(checkout_date) AS last_checkout
FROM reservations
GROUP BY ALL
