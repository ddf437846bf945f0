SELECT l.loan_id, l.customer_id, l.payment_date, l.payment_amount, l.repayment_id, l.created_date,
       l.payment_status, w.repayment_id AS winner_id, w.payment_status AS winner_status,
       l.principal_component IS DISTINCT FROM w.principal_component
           OR l.interest_component IS DISTINCT FROM w.interest_component
           OR l.late_fee IS DISTINCT FROM w.late_fee
           OR l.payment_status IS DISTINCT FROM w.payment_status AS values_differ
FROM ${ranked_repayments} AS l
JOIN ${winning_repayments} AS w
    ON l.loan_id = w.loan_id AND l.customer_id = w.customer_id AND l.payment_date = w.payment_date
   AND l.payment_amount IS NOT DISTINCT FROM w.payment_amount
WHERE l.recency > 1
