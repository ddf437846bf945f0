WITH payments AS (
    SELECT loan_id, customer_id, payment_date_key, payment_amount, min(load_no) AS load_no
    FROM (SELECT *, 1 AS load_no FROM ${earlier_payments}
          UNION ALL SELECT *, 2 FROM ${later_payments})
    GROUP BY ALL)
SELECT row_number() OVER (
           ORDER BY load_no, loan_id, customer_id, payment_date_key, payment_amount NULLS FIRST
       ) AS repayment_key, *
FROM payments
