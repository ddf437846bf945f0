SELECT customer_id, count(*) AS open_loans, sum(outstanding_principal)::DECIMAL(28, 2) AS exposure
FROM ${refresh_loan_status}
WHERE outstanding_principal > 0 AND customer_id IS NOT NULL
GROUP BY customer_id
