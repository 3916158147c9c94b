WITH attempts AS (
    SELECT *, lag(reservation_date) OVER (PARTITION BY customer_id ORDER BY reservation_date)
        AS previous
    FROM (SELECT DISTINCT * FROM reservation_requests)
    WHERE customer_id IS NOT NULL AND reservation_date IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (reservation_date > previous + INTERVAL 30 MINUTE) OVER (
        PARTITION BY customer_id ORDER BY reservation_date
    ) AS number
    FROM attempts
)
SELECT customer_id, min(reservation_date) AS session_start, max(reservation_date) AS session_end,
    count(*) AS request_count, count(DISTINCT room_id) AS room_count
FROM numbered
GROUP BY customer_id, number
