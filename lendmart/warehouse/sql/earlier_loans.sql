WITH loan_originations AS (FROM main.loan_originations WHERE received_on < DATE '2025-07-01'),
loan_disbursements AS (FROM main.loan_disbursements WHERE received_on < DATE '2025-07-01'),
loan_repayments AS (FROM main.loan_repayments WHERE received_on < DATE '2025-07-01')
SELECT * FROM ${refresh_loan_status}
