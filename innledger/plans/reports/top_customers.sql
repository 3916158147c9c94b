WITH spend AS (SELECT customer_id, sum(amount) AS paid FROM payments GROUP BY ALL)
SELECT first_name, last_name, paid::DECIMAL(22, 2) AS total_payment_amount
FROM spend JOIN customers USING (customer_id)
ORDER BY paid DESC, customer_id
LIMIT 3
