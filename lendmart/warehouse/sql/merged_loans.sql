WITH incoming_loans AS (
    WITH loan_originations AS (FROM main.loan_originations WHERE received_on >= DATE '2025-07-01')
    SELECT * FROM ${loan_facts})
SELECT * FROM ${loans_after_merge}
