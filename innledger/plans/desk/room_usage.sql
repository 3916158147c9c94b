SELECT room_id, count(*) AS reservation_count, sum(number_of_stay)::BIGINT AS nights
FROM reservations
GROUP BY ALL
