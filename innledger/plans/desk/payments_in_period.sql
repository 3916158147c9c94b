SELECT payment_id, customer_id, reservation_id, payment_date, paymenttype_id, amount
FROM payments
WHERE payment_date >= TIMESTAMP '2023-01-01' AND payment_date <= TIMESTAMP '2025-10-31'
