SELECT * EXCLUDE (load_no)
FROM (SELECT *, 1 AS load_no FROM ${earlier_payments} UNION ALL SELECT *, 2 FROM ${later_payments})
QUALIFY load_no = max(load_no) OVER (
    PARTITION BY loan_id, customer_id, payment_date_key, payment_amount)
