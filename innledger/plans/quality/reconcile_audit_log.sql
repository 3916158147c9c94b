WITH parsed AS (
    SELECT log_id, regexp_extract(log_details,
        '\ARoom Reserved - Reservation ID: (-?[0-9]+), Room ID: (-?[0-9]+)\z',
        ['id', 'room']) AS line,
        try_cast(line['id'] AS BIGINT) AS reservation_id,
        try_cast(line['room'] AS BIGINT) AS logged_room_id
    FROM stored_log WHERE msg = 'Room Reserved'
), readable AS (
    SELECT * FROM parsed WHERE reservation_id IS NOT NULL AND logged_room_id IS NOT NULL
)
SELECT 'stored_log' AS table_name, log_id AS row_key,
    CASE WHEN room_id IS NULL THEN 'unknown_reservation'
        WHEN log_id > min(log_id) OVER (PARTITION BY reservation_id) THEN 'repeated'
        WHEN room_id <> logged_room_id THEN 'room_differs' END AS finding,
    reservation_id, logged_room_id, room_id
FROM readable LEFT JOIN reservations USING (reservation_id)
QUALIFY finding IS NOT NULL
UNION ALL SELECT 'stored_log', log_id, 'unreadable', NULL, NULL, NULL
FROM parsed ANTI JOIN readable USING (log_id)
UNION ALL SELECT 'reservations', reservation_id, 'unlogged', reservation_id, NULL, room_id
FROM reservations ANTI JOIN readable USING (reservation_id)
