WITH stored AS (
    WITH loan_repayments AS (FROM main.loan_repayments WHERE received_on < DATE '2025-12-01')
    SELECT * FROM ${refresh_loan_status})
SELECT loan_id,
       s.total_paid_amount AS old_total_paid_amount,
       s.outstanding_principal AS old_outstanding_principal,
       s.status AS old_status, s.default_flag AS old_default_flag,
       n.total_paid_amount AS new_total_paid_amount,
       n.outstanding_principal AS new_outstanding_principal,
       n.status AS new_status, n.default_flag AS new_default_flag
FROM (FROM ${refresh_loan_status} EXCEPT FROM stored) AS n
JOIN stored AS s USING (loan_id)
