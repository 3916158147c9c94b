WITH checked AS (
    SELECT DISTINCT *,
        CASE WHEN regexp_full_match(date_of_birth,
            '[1-9]\d{3}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
            THEN try_cast(date_of_birth[:10] AS DATE) END AS born,
        CASE WHEN greatest(length(first_name), length(last_name), length(origin)) > 50
                OR length(email) > 100 OR length(phone_number) > 20
                OR date_of_birth IS NOT NULL AND born IS NULL THEN 'domain'
            WHEN first_name || last_name || email || date_of_birth || origin || phone_number IS NULL
                THEN 'not_null' END AS fault
    FROM customer_requests
), decided AS (
    SELECT *, coalesce(fault, CASE
        WHEN customer_id IS NULL THEN 'accepted'
        WHEN customer_id IN (SELECT customer_id FROM customers)
            OR seq > min(seq) OVER (PARTITION BY customer_id, fault) THEN 'primary_key'
        ELSE 'accepted' END) AS status
    FROM checked
), used AS (
    SELECT customer_id FROM customers UNION ALL SELECT customer_id FROM decided
    WHERE status = 'accepted'
)
SELECT seq, status,
    CASE status WHEN 'accepted'
        THEN coalesce(d.customer_id, (SELECT coalesce(max(customer_id), 0) FROM used)
        + row_number() OVER (PARTITION BY status, d.customer_id ORDER BY seq)) END AS customer_id,
    CASE status WHEN 'accepted' THEN born END AS date_of_birth
FROM decided d
