WITH paid AS (SELECT reservation_id, sum(amount) AS amount FROM payments GROUP BY ALL),
nights AS (
    SELECT room_type, unnest(range(checkin_date::DATE, checkout_date::DATE, INTERVAL 1 DAY))
        AS night,
        coalesce(amount, 0)::DOUBLE / (checkout_date::DATE - checkin_date::DATE) AS share
    FROM reservations JOIN rooms USING (room_id) LEFT JOIN paid USING (reservation_id)
    WHERE checkin_date::DATE < checkout_date::DATE
), sold AS (
    SELECT date_trunc('month', night)::DATE AS stay_month, room_type,
        count(*) AS sold_nights, sum(share) AS revenue
    FROM nights
    GROUP BY ALL
)
SELECT stay_month, room_type, sold_nights,
    room_count * day(last_day(stay_month)) AS available_nights,
    revenue, revenue / sold_nights AS revenue_per_sold_night,
    revenue / available_nights AS revenue_per_available_night
FROM sold JOIN (SELECT room_type, count(*) AS room_count FROM rooms GROUP BY ALL) USING (room_type)
