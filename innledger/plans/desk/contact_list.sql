SELECT 'All guests' AS ListName, customer_id, first_name AS FirstName, last_name AS LastName, email,
    phone_number AS PhoneNumber
FROM customers
