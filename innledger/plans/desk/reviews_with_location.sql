SELECT DISTINCT review_id, reservation_id, rating, reservation_location, room_id
FROM reviews JOIN reservations USING (reservation_id)
