SELECT DISTINCT seq,
    if(payment_id IS NULL, 'generated', 'checked') AS id_is,
    if(payment_date IS NULL, 'copied', 'checked') AS date_is,
    if(amount IS NULL, 'computed', 'replaced') AS amount_is
FROM payment_requests
