WITH checked AS (
    SELECT DISTINCT review_id, CASE
        WHEN strlen(comments) > 65535 THEN ['domain', 'comments']
        WHEN customer_id IS NULL THEN ['not_null', 'customer_id']
        WHEN reservation_id IS NULL THEN ['not_null', 'reservation_id']
        WHEN rating IS NULL THEN ['not_null', 'rating']
        WHEN comments IS NULL THEN ['not_null', 'comments']
        WHEN customer_id NOT IN (SELECT customer_id FROM customers)
            THEN ['foreign_key', 'customer_id']
        WHEN reservation_id NOT IN (SELECT reservation_id FROM reservations)
            THEN ['foreign_key', 'reservation_id']
        ELSE ['accepted', NULL] END AS verdict
    FROM reviews
)
SELECT review_id, verdict[1] AS status, verdict[2] AS column_name FROM checked
