WITH sorted AS (
    SELECT date_trunc('month', checkin_date)::DATE AS arrival_month, room_type, count(*) AS n,
        list_sort(list((checkin_date::DATE - reservation_date::DATE)::INT)) AS leads
    FROM reservations JOIN rooms USING (room_id)
    GROUP BY ALL
)
SELECT arrival_month, room_type, n AS reservation_count, list_avg(leads) AS mean_days,
    leads[(n + 1) // 2] AS median_days, leads[(9 * n + 9) // 10] AS p90_days
FROM sorted
