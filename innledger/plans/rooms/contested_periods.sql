WITH reach AS (
    SELECT *, max(checkout_date) OVER (
        PARTITION BY room_id ORDER BY checkin_date, seq ROWS BETWEEN UNBOUNDED PRECEDING
            AND 1 PRECEDING
    ) AS busy_until
    FROM (SELECT DISTINCT * FROM reservation_requests)
    WHERE room_id IS NOT NULL AND checkin_date < checkout_date
), clusters AS (
    SELECT *, count(*) FILTER (busy_until <= checkin_date) OVER (
        PARTITION BY room_id ORDER BY checkin_date, seq
    ) AS number
    FROM reach
)
SELECT room_id, min(checkin_date) AS period_start, max(checkout_date) AS period_end,
    count(*) AS request_count, count(DISTINCT customer_id) AS customer_count, min(seq) AS first_seq
FROM clusters
GROUP BY room_id, number
HAVING count(*) > 1
