-- Records from files have no received_on.
FROM main.loan_repayments
WHERE repayment_id IS NOT NULL AND customer_id IS NOT NULL
  AND length(loan_id) <= 50 AND coalesce(length(payment_status), 0) <= 20
UNION ALL BY NAME
SELECT * EXCLUDE (file_name) FROM ${stage_repayment_files}
