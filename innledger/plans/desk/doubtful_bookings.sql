SELECT reservation_id, reservation_date, number_of_stay, checkin_date, checkout_date
FROM reservations
WHERE reservation_date > checkin_date OR number_of_stay <= 0 AND checkin_date <> checkout_date
