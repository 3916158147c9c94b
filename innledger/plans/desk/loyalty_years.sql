SELECT customer_id, (
    12 * (year(latest) - year(earliest)) + month(latest) - month(earliest)
        - ((day(latest), latest::TIME) < (day(earliest), earliest::TIME))::INT
) // 12 AS loyalty_years
FROM (SELECT customer_id, min(payment_date) AS earliest, max(payment_date) AS latest FROM payments
    GROUP BY ALL)
