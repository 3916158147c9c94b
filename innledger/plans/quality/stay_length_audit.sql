SELECT reservation_id,
    CASE WHEN checkout_date < checkin_date THEN 'inverted'
        WHEN checkout_date = checkin_date THEN 'empty'
        WHEN number_of_stay <> checkout_date::DATE - checkin_date::DATE
            THEN 'nights_differ' END AS finding,
    number_of_stay, (checkout_date::DATE - checkin_date::DATE)::INT AS calendar_nights
FROM reservations
WHERE finding IS NOT NULL
