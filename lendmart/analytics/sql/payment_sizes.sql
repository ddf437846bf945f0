-- All positive payment amounts of each loan type and year, in ascending order.
SELECT loan_type, year(payment_date)::INT AS payment_year,
       list(payment_amount ORDER BY payment_amount) AS amounts
FROM ${winning_repayments} JOIN ${loan_facts} USING (loan_id)
WHERE payment_amount > 0
GROUP BY ALL
