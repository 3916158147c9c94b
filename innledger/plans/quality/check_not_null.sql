WITH derived AS (
    SELECT seq, p.customer_id, reservation_id, paymenttype_id,
        coalesce(payment_date, reservation_date) AS payment_date,
        price_per_night + services.price + reservationitems.price AS amount
    FROM payment_requests p
    LEFT JOIN reservations USING (reservation_id)
    LEFT JOIN rooms USING (room_id)
    LEFT JOIN services USING (service_id)
    LEFT JOIN reservationitems USING (reservation_item_id)
), flags AS (
    SELECT 'customer_requests' AS table_name, seq AS row_key, COLUMNS(* EXCLUDE customer_id) IS NULL
    FROM customer_requests
    UNION BY NAME
    SELECT 'reservation_requests' AS table_name, seq AS row_key, COLUMNS(*) IS NULL
    FROM reservation_requests
    UNION BY NAME
    SELECT 'payment_requests' AS table_name, seq AS row_key, COLUMNS(*) IS NULL FROM derived
    UNION BY NAME
    SELECT 'reviews' AS table_name, review_id AS row_key, COLUMNS(*) IS NULL FROM reviews
)
SELECT table_name, row_key, column_name
FROM (UNPIVOT flags ON COLUMNS(* EXCLUDE (table_name, row_key)) INTO NAME column_name VALUE missing)
WHERE missing
