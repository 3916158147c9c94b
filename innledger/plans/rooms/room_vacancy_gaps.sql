SELECT room_id,
    max(checkout_date) OVER (
        PARTITION BY room_id ORDER BY checkin_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS gap_start,
    checkin_date AS gap_end, (gap_end::DATE - gap_start::DATE)::INT AS free_nights
FROM reservations
WHERE checkin_date < checkout_date
QUALIFY gap_start < gap_end
