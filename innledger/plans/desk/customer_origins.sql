SELECT customer_id, origin,
    min(origin) OVER (PARTITION BY lower(strip_accents(rtrim(origin, ' ')))) AS origin_group
FROM customers
