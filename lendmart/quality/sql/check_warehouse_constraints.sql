-- Loads give unique keys and valid date keys by their own rules, so only these can be broken.
WITH texts AS (
    SELECT 'dim_customer' AS table_name, *
    FROM (UNPIVOT (SELECT * EXCLUDE (customer_id, dob, created_date) FROM ${newest_customers})
          ON COLUMNS(*))
    UNION ALL
    SELECT 'fact_loan', *
    FROM (UNPIVOT (SELECT loan_id, loan_type, channel, status FROM ${refresh_loan_status})
          ON COLUMNS(*))
    UNION ALL
    SELECT 'fact_repayment', *
    FROM (UNPIVOT (SELECT loan_id, payment_status FROM ${payment_facts}) ON COLUMNS(*))),
violations AS (
    SELECT table_name, name AS column_name, 'too_long' AS violation
    FROM texts
    WHERE length(value) > CASE WHEN name IN ('email', 'address_line1') THEN 100
                               WHEN name IN ('phone', 'postal_code', 'payment_status') THEN 20
                               ELSE 50 END
    UNION ALL
    SELECT 'fact_loan', 'customer_id', if(customer_id IS NULL, 'missing_value', 'no_parent')
    FROM ${loan_facts} ANTI JOIN customer_records USING (customer_id)
    UNION ALL
    SELECT 'fact_repayment', 'customer_id', 'no_parent'
    FROM ${payment_facts} ANTI JOIN customer_records USING (customer_id))
SELECT *, count(*) AS row_count FROM violations GROUP BY ALL
