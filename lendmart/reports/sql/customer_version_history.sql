WITH changes AS (
    SELECT *, (first_name, last_name, dob, email, phone, address_line1, city, state, postal_code,
               country) AS attributes
    FROM ${dated_customer_records}
    QUALIFY attributes IS DISTINCT FROM
            lag(attributes) OVER (PARTITION BY customer_id ORDER BY created_date))
SELECT customer_id, row_number() OVER in_order::INT AS version_no,
       * EXCLUDE (customer_id, created_date, attributes),
       created_date AS valid_from, lead(created_date) OVER in_order AS valid_to
FROM changes
WINDOW in_order AS (PARTITION BY customer_id ORDER BY created_date)
