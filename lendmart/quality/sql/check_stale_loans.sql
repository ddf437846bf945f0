WITH merged AS (SELECT * EXCLUDE (merge_action) FROM ${merged_loans}),
stored_loans AS (FROM merged),
stored_payments AS ${merged_payments}
SELECT loan_id,
       s.total_paid_amount AS stored_total_paid_amount,
       s.outstanding_principal AS stored_outstanding_principal,
       s.status AS stored_status, s.default_flag AS stored_default_flag,
       e.total_paid_amount AS expected_total_paid_amount,
       e.outstanding_principal AS expected_outstanding_principal,
       e.status AS expected_status, e.default_flag AS expected_default_flag
FROM (FROM ${refreshed_loans} EXCEPT FROM stored_loans) AS e
JOIN stored_loans AS s USING (loan_id)
