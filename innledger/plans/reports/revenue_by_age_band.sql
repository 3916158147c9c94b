WITH aged AS (
    SELECT booker.customer_id, amount,
        year(reservation_date) - year(date_of_birth)
            - (strftime(reservation_date, '%m-%d') < strftime(date_of_birth, '%m-%d'))::INT AS age
    FROM customers booker JOIN reservations USING (customer_id) JOIN payments USING (reservation_id)
)
SELECT (CASE WHEN age < 0 THEN -1 ELSE age // 10 * 10 END)::INT AS age_band,
    count(DISTINCT customer_id) AS booker_count, count(*) AS payment_count,
    sum(amount)::DECIMAL(22, 2) AS total_amount
FROM aged
GROUP BY ALL
