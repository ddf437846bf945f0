SELECT loan_id, payment_date, coalesce(sum(payment_amount), 0) AS day_paid,
       sum(principal_component) AS day_principal,
       count(*) FILTER (payment_status = 'Late') AS day_late,
       count(*) FILTER (payment_status = 'Missed') AS day_missed
FROM ${winning_repayments}
GROUP BY ALL
