WITH grouped_loans AS (SELECT *, status AS grouped_by FROM ${refresh_loan_status})
SELECT * RENAME (grouped_by AS status) FROM ${loan_measures}
