SELECT min(booker.origin) AS origin, count(*) AS TotalTransactions,
    sum(amount)::DECIMAL(22, 2) AS TotalAmount
FROM customers booker JOIN reservations USING (customer_id) JOIN payments USING (reservation_id)
GROUP BY lower(strip_accents(rtrim(booker.origin, ' ')))
ORDER BY 3 DESC, 1
