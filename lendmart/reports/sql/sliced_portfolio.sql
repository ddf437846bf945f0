WITH facts AS (
    SELECT customer_id, originated_on AS day, loan_id, approved_amount AS approved,
           disbursed_amount AS disbursed, default_flag
    FROM ${dated_loans}
    UNION ALL BY NAME
    SELECT customer_id, payment_date AS day, payment_amount FROM ${winning_repayments})
SELECT state, quarter(day)::INT AS calendar_quarter, count(loan_id) AS loan_count,
       coalesce(sum(approved), 0)::DECIMAL(28, 2) AS approved_amount,
       coalesce(sum(disbursed), 0)::DECIMAL(28, 2) AS disbursed_amount,
       count(*) FILTER (default_flag = 1) AS default_count,
       count(*) FILTER (loan_id IS NULL) AS payment_count,
       coalesce(sum(payment_amount), 0)::DECIMAL(28, 2) AS repaid_amount
FROM facts JOIN ${newest_customers} USING (customer_id)
WHERE country = 'Ardovenia' AND year(day) = 2024
GROUP BY ALL
