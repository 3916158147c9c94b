WITH ends AS (
    SELECT *, least(reservation_date, checkin_date) AS earliest,
        greatest(reservation_date, checkin_date) AS latest
    FROM reservations
)
SELECT reservation_id, CASE WHEN checkin_date < reservation_date THEN -1 ELSE 1 END * (
    12 * (year(latest) - year(earliest)) + month(latest) - month(earliest)
        - ((day(latest), latest::TIME) < (day(earliest), earliest::TIME))::INT
) AS months_ahead
FROM ends
