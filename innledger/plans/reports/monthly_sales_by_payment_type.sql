WITH monthly AS (
    SELECT date_trunc('month', payment_date)::DATE AS payment_month, paymenttype_id,
        count(*) AS payment_count, sum(amount)::DECIMAL(22, 2) AS total_amount
    FROM payments
    GROUP BY ALL
)
SELECT m.payment_month, m.paymenttype_id, paymenttype_name, m.payment_count, m.total_amount,
    sum(m.total_amount) OVER (
        PARTITION BY m.paymenttype_id, year(m.payment_month) ORDER BY m.payment_month
    )::DECIMAL(22, 2) AS year_to_date,
    year_ago.total_amount AS previous_year_amount
FROM monthly m
LEFT JOIN payment_type USING (paymenttype_id)
LEFT JOIN monthly year_ago ON year_ago.paymenttype_id = m.paymenttype_id
    AND year_ago.payment_month = m.payment_month - INTERVAL 1 YEAR
