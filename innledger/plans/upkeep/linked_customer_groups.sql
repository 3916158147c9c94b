WITH RECURSIVE contacts AS (
    SELECT customer_id, unnest(['email', 'phone']) AS channel,
        unnest([lower(trim(email, ' ')), regexp_replace(phone_number, '[^0-9]', '', 'g')])
            AS contact
    FROM customers
), spokes AS (
    SELECT customer_id AS a, min(customer_id) OVER (PARTITION BY channel, contact) AS b
    FROM contacts
    WHERE contact <> ''
), links AS (SELECT a, b FROM spokes UNION SELECT b, a FROM spokes),
reached(customer_id, start) AS (
    SELECT customer_id, customer_id FROM customers
    WHERE customer_id NOT IN (SELECT a FROM links WHERE b < a)
    UNION
    SELECT b, start FROM reached JOIN links ON a = customer_id WHERE start < b
)
SELECT customer_id, min(start) AS group_id, count(*) OVER (PARTITION BY min(start)) AS group_size
FROM reached
GROUP BY customer_id
