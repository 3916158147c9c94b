SELECT review_id, NULL::BIGINT AS seq, customer_id, reservation_id, rating, comments
FROM stored_reviews
UNION ALL
SELECT (SELECT coalesce(max(review_id), 0) FROM stored_reviews)
        + row_number() OVER (ORDER BY review_id),
    review_id, customer_id, reservation_id, rating, comments
FROM (SELECT DISTINCT * FROM reviews)
WHERE rating IS NOT NULL AND strlen(comments) <= 65535
    AND customer_id IN (SELECT customer_id FROM customers)
    AND reservation_id IN (SELECT reservation_id FROM reservations)
