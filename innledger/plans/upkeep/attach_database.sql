SELECT 'customers' AS table_name,
    'customer_id,first_name,last_name,email,date_of_birth,origin,phone_number' AS column_names,
    count(*) AS row_count
FROM customers
UNION ALL SELECT 'rooms', 'room_id,room_number,room_type,price_per_night', count(*) FROM rooms
UNION ALL SELECT 'services', 'service_id,service_name,price', count(*) FROM services
UNION ALL SELECT 'reservationitems', 'reservation_item_id,reservation_item_name,price', count(*)
FROM reservationitems
UNION ALL SELECT 'payment_type', 'paymenttype_id,paymenttype_name', count(*) FROM payment_type
UNION ALL SELECT 'reservations',
    'reservation_id,customer_id,service_id,reservation_item_id,room_id,reservation_date,'
        || 'reservation_location,number_of_stay,checkin_date,checkout_date', count(*)
FROM reservations
UNION ALL SELECT 'payments',
    'payment_id,customer_id,reservation_id,payment_date,paymenttype_id,amount', count(*)
FROM payments
UNION ALL SELECT 'reviews', 'review_id,customer_id,reservation_id,rating,comments', count(*)
FROM reviews
UNION ALL SELECT 'log', 'log_id,log_details,msg,log_timestamp', 0
