WITH spellings AS (
    SELECT 'origin' AS column_name, origin AS spelling, count(*) AS row_count FROM customers
    GROUP BY origin
    UNION ALL
    SELECT 'reservation_location', reservation_location, count(*) FROM reservations GROUP BY 2
)
SELECT *, min(spelling) OVER same AS group_label, (sum(row_count) OVER same)::BIGINT AS group_rows
FROM spellings
WINDOW same AS (PARTITION BY column_name, lower(strip_accents(rtrim(spelling, ' '))))
