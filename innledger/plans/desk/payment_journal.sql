SELECT payments.*, paymenttype_name FROM payments LEFT JOIN payment_type USING (paymenttype_id)
