SELECT paymenttype_id, count(*) AS payment_count, sum(amount)::DECIMAL(22, 2) AS total_amount
FROM payments
GROUP BY ALL
ORDER BY total_amount DESC, paymenttype_id
