SELECT payment_id, customer_id, reservation_id, payment_date, paymenttype_id, amount FROM payments
