WITH known AS (SELECT payment_id FROM payments UNION ALL SELECT payment_id FROM payment_requests)
SELECT seq,
    coalesce(q.payment_id, (SELECT coalesce(max(payment_id), 0) FROM known)
        + count(*) FILTER (q.payment_id IS NULL) OVER (ORDER BY seq)) AS payment_id,
    q.payment_id IS NULL AS assigned
FROM (SELECT DISTINCT * FROM payment_requests) q
