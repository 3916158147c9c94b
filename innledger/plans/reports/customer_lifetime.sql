-- DuckDB divides decimals as doubles, so averages are taken in integers, halves away from zero.
WITH booked AS (
    SELECT customer_id, count(*) AS bookings, sum(number_of_stay)::BIGINT AS charged,
        min(reservation_date) AS earliest, max(reservation_date) AS latest
    FROM reservations
    GROUP BY ALL
), paid AS (
    SELECT customer_id, count(*) AS times, sum(amount) AS amount FROM payments GROUP BY ALL
), rated AS (
    SELECT customer_id, count(*) AS n, sum(rating) AS points
    FROM (SELECT DISTINCT * FROM reviews WHERE rating IS NOT NULL)
    GROUP BY ALL
)
SELECT customer_id, coalesce(bookings, 0) AS reservation_count, coalesce(charged, 0) AS nights,
    12 * (year(latest) - year(earliest)) + month(latest) - month(earliest)
        - ((day(latest), latest::TIME) < (day(earliest), earliest::TIME))::INT AS tenure_months,
    coalesce(times, 0) AS payment_count, coalesce(amount, 0)::DECIMAL(22, 2) AS paid_amount,
    coalesce(n, 0) AS rating_count,
    ((sign(points) * ((20000 * abs(points) + n) // (2 * n)))::BIGINT * 0.0001)::DECIMAL(14, 4)
        AS average_rating
FROM customers
LEFT JOIN booked USING (customer_id)
LEFT JOIN paid USING (customer_id)
LEFT JOIN rated USING (customer_id)
