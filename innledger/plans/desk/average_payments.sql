-- DuckDB divides decimals as doubles, so averages are taken in integers, halves away from zero.
SELECT customer_id,
    ((sign(cents) * ((2 * abs(cents) + n) // (2 * nullif(n, 0))))::DECIMAL(22,
        0) * 0.01)::DECIMAL(22, 2)
        AS average_amount
FROM (SELECT customer_id, (sum(amount) * 100)::HUGEINT AS cents, count(*) AS n FROM payments
    GROUP BY ALL)
