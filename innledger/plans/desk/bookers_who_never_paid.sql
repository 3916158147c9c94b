SELECT customer_id, first_name, last_name, email
FROM customers
WHERE customer_id IN (SELECT customer_id FROM reservations EXCEPT SELECT customer_id FROM payments)
