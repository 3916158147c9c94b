WITH spend AS (
    SELECT date_trunc('month', payment_date)::DATE AS payment_month, customer_id,
        sum(amount)::DECIMAL(22, 2) AS total_amount
    FROM payments
    GROUP BY ALL
)
SELECT payment_month,
    (row_number() OVER (PARTITION BY payment_month ORDER BY total_amount DESC, customer_id))::INT
        AS spend_rank,
    customer_id, first_name, last_name, total_amount
FROM spend JOIN customers USING (customer_id)
QUALIFY spend_rank <= 3
