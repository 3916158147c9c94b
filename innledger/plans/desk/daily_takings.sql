SELECT payment_date::DATE AS payment_day, sum(amount)::DECIMAL(22, 2) AS total_amount
FROM payments
GROUP BY ALL
