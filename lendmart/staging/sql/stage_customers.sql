SELECT * EXCLUDE (received_on),
       CASE WHEN customer_id IS NULL THEN 'customer_id'
            WHEN length(first_name) > 50 THEN 'first_name'
            WHEN length(last_name) > 50 THEN 'last_name'
            WHEN length(email) > 100 THEN 'email'
            WHEN length(phone) > 20 THEN 'phone'
            WHEN length(address_line1) > 100 THEN 'address_line1'
            WHEN length(city) > 50 THEN 'city'
            WHEN length(state) > 50 THEN 'state'
            WHEN length(postal_code) > 20 THEN 'postal_code'
            WHEN length(country) > 50 THEN 'country' END AS reject_reason
FROM customer_records
