WITH supplied AS (
    SELECT 'customer_requests' AS table_name, seq, customer_id AS key_value,
        customer_id IN (SELECT customer_id FROM customers) AS is_stored
    FROM customer_requests
    UNION
    SELECT 'payment_requests', seq, payment_id, payment_id IN (SELECT payment_id FROM payments)
    FROM payment_requests
)
SELECT table_name, seq, key_value, CASE WHEN is_stored THEN 'stored' ELSE 'repeated' END AS rule,
    min(seq) OVER (PARTITION BY table_name, key_value) AS first_seq
FROM supplied
WHERE key_value IS NOT NULL
QUALIFY is_stored OR first_seq < seq
