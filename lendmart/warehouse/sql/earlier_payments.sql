WITH loan_repayments AS (FROM main.loan_repayments WHERE received_on < DATE '2025-07-01')
SELECT * FROM ${payment_facts}
