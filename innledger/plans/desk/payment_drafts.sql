SELECT payment_id, customer_id, reservation_id, NULL::TIMESTAMP AS payment_date, paymenttype_id,
    NULL::DECIMAL(12, 2) AS amount
FROM (SELECT DISTINCT * FROM payment_requests) q
