WITH spend AS (SELECT customer_id, sum(amount)::DECIMAL(22, 2) AS total_amount FROM payments
    GROUP BY ALL)
SELECT min(c.origin) OVER country AS origin,
    (row_number() OVER (country ORDER BY total_amount DESC, customer_id))::INT AS spend_rank,
    customer_id, first_name, last_name, total_amount
FROM spend JOIN customers c USING (customer_id)
WINDOW country AS (PARTITION BY lower(strip_accents(rtrim(c.origin, ' '))))
QUALIFY spend_rank <= 3
