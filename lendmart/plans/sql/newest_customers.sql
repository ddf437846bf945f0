-- The newest record of each customer.
SELECT * EXCLUDE (received_on)
FROM customer_records
WHERE customer_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY customer_id
    ORDER BY created_date DESC, first_name DESC, last_name DESC, dob DESC, email DESC, phone DESC,
             address_line1 DESC, city DESC, state DESC, postal_code DESC, country DESC)
