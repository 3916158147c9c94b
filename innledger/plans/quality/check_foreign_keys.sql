WITH cells AS (
    UNPIVOT (
        SELECT 'reservations' AS table_name, reservation_id AS row_key,
            customer_id, service_id, reservation_item_id, room_id
        FROM reservations
        UNION BY NAME
        SELECT 'payments' AS table_name, payment_id AS row_key, customer_id, reservation_id,
            paymenttype_id
        FROM payments
        UNION BY NAME
        SELECT 'reviews' AS table_name, review_id AS row_key, customer_id, reservation_id
        FROM reviews
    ) ON COLUMNS('_id$') INTO NAME column_name VALUE id
), parents(parent_table, column_name, id) AS (
    SELECT 'customers', 'customer_id', customer_id FROM customers
    UNION ALL SELECT 'reservations', 'reservation_id', reservation_id FROM reservations
    UNION ALL SELECT 'rooms', 'room_id', room_id FROM rooms
    UNION ALL SELECT 'services', 'service_id', service_id FROM services
    UNION ALL SELECT 'reservationitems', 'reservation_item_id', reservation_item_id
    FROM reservationitems
    UNION ALL SELECT 'payment_type', 'paymenttype_id', paymenttype_id FROM payment_type
), key_columns(parent_table, column_name) AS (
    VALUES ('customers', 'customer_id'), ('reservations', 'reservation_id'), ('rooms', 'room_id'),
        ('services', 'service_id'), ('reservationitems', 'reservation_item_id'),
        ('payment_type', 'paymenttype_id')
)
SELECT table_name, row_key, column_name, id AS missing_key, parent_table
FROM (FROM cells ANTI JOIN parents USING (column_name, id)) JOIN key_columns USING (column_name)
