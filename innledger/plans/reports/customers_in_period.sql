SELECT first_name, last_name
FROM reservations JOIN customers USING (customer_id)
WHERE reservation_date >= TIMESTAMP '2023-01-01' AND reservation_date <= TIMESTAMP '2025-01-01'
