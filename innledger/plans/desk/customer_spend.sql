SELECT customer_id, first_name, last_name, sum(amount)::DECIMAL(22, 2) AS total_amount
FROM payments JOIN customers USING (customer_id)
GROUP BY ALL
