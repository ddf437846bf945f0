FROM main.loan_originations
WHERE loan_origination_id IS NOT NULL AND loan_id IS NOT NULL AND customer_id IS NOT NULL
  AND greatest(length(loan_id), length(loan_type), length(channel), length(status)) <= 50
