WITH tests AS (
    SELECT 'customer_requests' AS table_name, seq AS row_key,
        length(first_name) > 50 AS first_name, length(last_name) > 50 AS last_name,
        length(origin) > 50 AS origin, length(email) > 100 AS email,
        length(phone_number) > 20 AS phone_number,
        date_of_birth IS NOT NULL AND (
            CASE WHEN regexp_full_match(date_of_birth,
                '[1-9]\d{3}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
                THEN try_cast(date_of_birth[:10] AS DATE) END
        ) IS NULL AS date_of_birth
    FROM customer_requests
    UNION BY NAME
    SELECT 'reservation_requests' AS table_name, seq AS row_key,
        length(reservation_location) > 50 AS reservation_location,
        service_id NOT BETWEEN -128 AND 127 AS service_id,
        reservation_item_id NOT BETWEEN -128 AND 127 AS reservation_item_id
    FROM reservation_requests
    UNION BY NAME
    SELECT 'payment_requests' AS table_name, seq AS row_key,
        paymenttype_id NOT BETWEEN -128 AND 127 AS paymenttype_id
    FROM payment_requests
    UNION BY NAME
    SELECT 'reviews' AS table_name, review_id AS row_key, strlen(comments) > 65535 AS comments
    FROM reviews
)
SELECT table_name, row_key, column_name,
    CASE WHEN column_name = 'date_of_birth' THEN 'bad_date'
        WHEN ends_with(column_name, '_id') THEN 'out_of_range'
        ELSE 'too_long' END AS rule
FROM (UNPIVOT tests ON COLUMNS(* EXCLUDE (table_name, row_key)) INTO NAME column_name VALUE broken)
WHERE broken
