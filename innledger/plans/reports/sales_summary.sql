-- DuckDB divides decimals as doubles, so averages are taken in integers, halves away from zero.
WITH sales AS (
    SELECT count(*) AS n, (sum(amount) * 100)::HUGEINT AS cents,
        min(payment_date) AS earliest, max(payment_date) AS latest
    FROM payments
    WHERE payment_date >= TIMESTAMP '2023-01-01' AND payment_date <= TIMESTAMP '2025-10-31'
), spans AS (
    SELECT *, 12 * (year(latest) - year(earliest)) + month(latest) - month(earliest)
        - ((day(latest), latest::TIME) < (day(earliest), earliest::TIME))::INT AS m,
            m // 12 + 1 AS y
    FROM sales
)
SELECT '01/2023 - 10/2025' AS PeriodOfSales, n AS TotalSales, y AS "Years",
    ((sign(cents) * ((2 * abs(cents) + y) // (2 * nullif(y, 0))))::DECIMAL(22,
        0) * 0.01)::DECIMAL(22, 2) AS YearlyAverage,
    ((sign(cents) * ((2 * abs(cents) + m) // (2 * nullif(m, 0))))::DECIMAL(22,
        0) * 0.01)::DECIMAL(22, 2) AS MonthlyAverage
FROM spans
