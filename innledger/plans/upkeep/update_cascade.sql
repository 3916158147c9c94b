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
), asked AS (
    SELECT DISTINCT seq,
        unnest(['customer_id', 'reservation_id', 'room_id', 'service_id', 'reservation_item_id',
            'paymenttype_id']) AS column_name,
        unnest([customer_id, reservation_id, room_id, service_id, reservation_item_id,
            paymenttype_id]) AS id,
        unnest([new_customer_id, new_reservation_id, new_room_id, new_service_id,
            new_reservation_item_id,
            new_paymenttype_id]) AS new_value
    FROM key_changes
    WHERE change_kind = 'rekey'
), first_per_old AS (
    SELECT * FROM asked SEMI JOIN parents USING (column_name, id)
    WHERE new_value IS NOT NULL
        AND NOT EXISTS (FROM parents p WHERE p.column_name = asked.column_name AND p.id = new_value)
    QUALIFY seq = min(seq) OVER (PARTITION BY column_name, id)
), kept AS (
    FROM first_per_old QUALIFY seq = min(seq) OVER (PARTITION BY column_name, new_value)
)
SELECT table_name, row_key, column_name, id AS old_value, new_value
FROM (FROM cells UNION ALL SELECT parent_table, id, column_name, id FROM parents)
JOIN kept USING (column_name, id)
