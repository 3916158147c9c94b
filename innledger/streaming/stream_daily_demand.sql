SELECT reservation_date::DATE AS booking_day, room_type, count(*) AS request_count,
    coalesce(sum(number_of_stay), 0)::BIGINT AS requested_nights,
    count(*) FILTER (received_at > reservation_date + INTERVAL 24 HOUR) AS late_count
FROM (SELECT DISTINCT * FROM reservation_requests) JOIN rooms USING (room_id)
WHERE reservation_date IS NOT NULL
GROUP BY ALL
