WITH deliveries AS (
    SELECT 'customer_requests' AS table_name, received_at::DATE AS received_day, statement_id, seq
    FROM customer_requests
    UNION ALL SELECT 'reservation_requests', received_at::DATE, statement_id, seq
    FROM reservation_requests
    UNION ALL SELECT 'payment_requests', received_at::DATE, statement_id, seq FROM payment_requests
), sized AS (
    SELECT *, count(DISTINCT seq) OVER (PARTITION BY table_name, received_day, statement_id) AS size
    FROM deliveries
)
SELECT table_name, received_day, count(*) AS delivered_rows, count(DISTINCT seq) AS distinct_rows,
    count(*) - count(DISTINCT seq) AS repeated_rows,
        count(DISTINCT statement_id) AS statement_count,
    max(size) AS largest_statement
FROM sized
GROUP BY ALL
