WITH activity AS (
    SELECT reservation_id, customer_id AS other_id, amount FROM payments
    UNION ALL
    SELECT reservation_id, customer_id, NULL FROM (SELECT DISTINCT * FROM reviews)
)
SELECT customer_id AS booker_id, other_id, count(amount) AS payment_count,
    count(*) - count(amount) AS review_count,
        coalesce(sum(amount), 0)::DECIMAL(22, 2) AS paid_amount,
    count(DISTINCT reservation_id) AS reservation_count
FROM activity JOIN reservations USING (reservation_id)
WHERE other_id <> customer_id
GROUP BY ALL
