SELECT * EXCLUDE (received_on), count(*) OVER (PARTITION BY loan_id) AS record_count
FROM loan_disbursements
WHERE loan_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY loan_id
    ORDER BY created_date DESC, disbursement_id DESC, customer_id DESC, disbursement_date DESC,
             disbursed_amount DESC, disbursement_method DESC)
