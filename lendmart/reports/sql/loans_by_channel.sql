WITH grouped_loans AS (SELECT *, channel AS grouped_by FROM ${refresh_loan_status})
SELECT * RENAME (grouped_by AS channel) FROM ${loan_measures}
