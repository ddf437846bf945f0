SELECT n.loan_id, n.customer_id, s.month_end AS checked_on, n.disbursed_amount,
       count(*) AS delinquent_loans,
       sum(s.outstanding_principal)::DECIMAL(28, 2) AS delinquent_principal
FROM ${dated_loans} AS n
JOIN ${month_end_loan_snapshot} AS s
    ON s.customer_id = n.customer_id AND s.loan_id <> n.loan_id
   AND s.month_end = date_trunc('month', n.originated_on)::DATE - 1
WHERE n.disbursed_amount IS NOT NULL AND s.status = 'Delinquent'
GROUP BY ALL
