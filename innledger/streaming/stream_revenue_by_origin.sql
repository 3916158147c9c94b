WITH bookers AS (
    SELECT customer_id, min(origin) OVER (PARTITION BY lower(strip_accents(rtrim(origin, ' '))))
        AS label
    FROM customers
)
SELECT label AS origin, year(payment_date)::INT AS payment_year, count(*) AS payment_count,
    sum(amount)::DECIMAL(22, 2) AS total_amount
FROM bookers JOIN reservations USING (customer_id) JOIN payments USING (reservation_id)
GROUP BY ALL
