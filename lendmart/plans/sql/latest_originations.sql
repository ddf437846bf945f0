SELECT * EXCLUDE (received_on), count(*) OVER (PARTITION BY loan_id) AS record_count
FROM loan_originations
WHERE loan_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY loan_id
    ORDER BY created_date DESC, loan_origination_id DESC, customer_id DESC, application_date DESC,
             approval_date DESC, loan_amount DESC, interest_rate DESC, loan_term_months DESC,
             loan_type DESC, channel DESC, status DESC)
