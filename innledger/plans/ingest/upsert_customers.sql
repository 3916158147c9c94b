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
), latest AS (
    SELECT customer_id, first_name, last_name, email, born AS date_of_birth, origin, phone_number
    FROM checked
    WHERE fault IS NULL AND customer_id IS NOT NULL
    QUALIFY seq = max(seq) OVER (PARTITION BY customer_id)
), changed AS (FROM latest EXCEPT FROM customers)
SELECT *, CASE WHEN customer_id IN (SELECT customer_id FROM customers)
    THEN 'updated' ELSE 'inserted' END AS outcome
FROM changed
UNION ALL
SELECT *, 'unchanged' FROM customers ANTI JOIN changed USING (customer_id)
