WITH grouped_loans AS (SELECT *, loan_type AS grouped_by FROM ${refresh_loan_status})
SELECT * RENAME (grouped_by AS loan_type) FROM ${loan_measures}
