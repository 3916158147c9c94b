SELECT DISTINCT seq, q.date_of_birth AS supplied_text,
    CASE WHEN regexp_full_match(supplied_text, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
        THEN try_cast(supplied_text AS TIMESTAMP) END AS parsed_time,
    CASE WHEN year(parsed_time) >= 1000 THEN parsed_time::DATE END AS date_of_birth
FROM customer_requests q
