-- Records from files have no received_on.
FROM main.loan_disbursements
WHERE disbursement_id IS NOT NULL AND loan_id IS NOT NULL AND customer_id IS NOT NULL
  AND greatest(length(loan_id), length(disbursement_method)) <= 50
UNION ALL BY NAME
SELECT * EXCLUDE (file_name) FROM ${stage_disbursement_files}
