WITH checked AS (
    SELECT q.*, reservation_date,
        number_of_stay * (price_per_night + services.price + reservationitems.price)::DECIMAL(22, 2)
            AS due,
        CASE WHEN payment_date <> reservation_date THEN 'date_mismatch'
            WHEN abs(due) >= 10000000000 THEN 'domain'
            WHEN q.customer_id IS NULL OR paymenttype_id IS NULL OR due IS NULL THEN 'not_null'
            WHEN q.customer_id NOT IN (SELECT customer_id FROM customers)
                OR paymenttype_id NOT IN (SELECT paymenttype_id FROM payment_type)
                    THEN 'foreign_key'
        END AS fault
    FROM (SELECT DISTINCT * FROM payment_requests) q
    LEFT JOIN reservations USING (reservation_id)
    LEFT JOIN rooms USING (room_id)
    LEFT JOIN services USING (service_id)
    LEFT JOIN reservationitems USING (reservation_item_id)
), decided AS (
    SELECT *, coalesce(fault, CASE
        WHEN payment_id IS NULL THEN 'accepted'
        WHEN payment_id IN (SELECT payment_id FROM payments)
            OR seq > min(seq) OVER (PARTITION BY payment_id, fault) THEN 'primary_key'
        ELSE 'accepted' END) AS status
    FROM checked
), used AS (
    SELECT payment_id FROM payments UNION ALL SELECT payment_id FROM decided
    WHERE status = 'accepted'
)
SELECT seq, status,
    CASE status WHEN 'accepted'
        THEN coalesce(d.payment_id, (SELECT coalesce(max(payment_id), 0) FROM used)
        + row_number() OVER (PARTITION BY status, d.payment_id ORDER BY seq)) END AS payment_id,
    CASE status WHEN 'accepted' THEN reservation_date END AS payment_date,
    (CASE status WHEN 'accepted' THEN due END)::DECIMAL(12, 2) AS amount,
    CASE status WHEN 'date_mismatch' THEN 'Reservation date must match payment date' END AS message
FROM decided d
