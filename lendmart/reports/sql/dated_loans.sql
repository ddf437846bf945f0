-- The current loans with the days that their date keys stand for.
SELECT *, strptime(origination_date_key::VARCHAR, '%Y%m%d')::DATE AS originated_on,
       strptime(disbursement_date_key::VARCHAR, '%Y%m%d')::DATE AS disbursed_on,
       strptime(maturity_date_key::VARCHAR, '%Y%m%d')::DATE AS matures_on
FROM ${refresh_loan_status}
