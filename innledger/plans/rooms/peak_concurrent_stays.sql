WITH events AS (
    SELECT lower(strip_accents(rtrim(reservation_location, ' '))) AS place, reservation_location,
        unnest([checkin_date, checkout_date]) AS instant, unnest([1, -1]) AS change
    FROM reservations
    WHERE checkin_date < checkout_date
), levels AS (
    SELECT *, sum(change) OVER (PARTITION BY place ORDER BY instant) AS stays FROM events
)
SELECT min(reservation_location) AS reservation_location, count(*) // 2 AS stay_count,
    max(stays)::BIGINT AS peak_stays, first(instant ORDER BY stays DESC, instant) AS peak_at
FROM levels
GROUP BY place
