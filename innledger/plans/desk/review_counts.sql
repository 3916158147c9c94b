SELECT reservation_id, count(*) AS review_count, count(rating) AS rating_count
FROM (SELECT DISTINCT * FROM reviews WHERE reservation_id IS NOT NULL)
GROUP BY ALL
