WITH letters AS (SELECT 'abcdefghijklmnopqrstuvwxyz' AS small, upper(small) AS capital),
loan_originations AS (
    SELECT r.* REPLACE (translate(rtrim(loan_id, ' '), small, capital) AS loan_id)
    FROM main.loan_originations AS r, letters),
loan_disbursements AS (
    SELECT r.* REPLACE (translate(rtrim(loan_id, ' '), small, capital) AS loan_id)
    FROM main.loan_disbursements AS r, letters),
loan_repayments AS (
    SELECT r.* REPLACE (translate(rtrim(loan_id, ' '), small, capital) AS loan_id)
    FROM main.loan_repayments AS r, letters),
stored_loans AS ${loan_facts},
stored_payments AS (
    SELECT p.* REPLACE (
        CASE translate(rtrim(payment_status, ' '), small, capital)
            WHEN 'LATE' THEN 'Late' WHEN 'MISSED' THEN 'Missed' END AS payment_status)
    FROM ${payment_facts} AS p, letters)
SELECT * FROM ${refreshed_loans}
