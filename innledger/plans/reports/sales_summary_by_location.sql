-- DuckDB divides decimals as doubles, so averages are taken in integers, halves away from zero.
WITH sales AS (
    SELECT min(r.reservation_location) AS reservation_location, count(*) AS payment_count,
        sum(amount)::DECIMAL(22, 2) AS total_amount, (sum(amount) * 100)::HUGEINT AS cents,
        min(payment_date) AS earliest, max(payment_date) AS latest
    FROM payments JOIN reservations r USING (reservation_id)
    WHERE payment_date >= TIMESTAMP '2023-01-01' AND payment_date <= TIMESTAMP '2025-10-31'
    GROUP BY lower(strip_accents(rtrim(r.reservation_location, ' ')))
), spans AS (
    SELECT *, 12 * (year(latest) - year(earliest)) + month(latest) - month(earliest)
        - ((day(latest), latest::TIME) < (day(earliest), earliest::TIME))::INT AS m,
            m // 12 + 1 AS y
    FROM sales
)
SELECT reservation_location, payment_count, total_amount, y AS year_count,
    ((sign(cents) * ((2 * abs(cents) + y) // (2 * nullif(y, 0))))::DECIMAL(22,
        0) * 0.01)::DECIMAL(22, 2) AS yearly_average,
    ((sign(cents) * ((2 * abs(cents) + m) // (2 * nullif(m, 0))))::DECIMAL(22,
        0) * 0.01)::DECIMAL(22, 2) AS monthly_average
FROM spans
