SELECT 'fact_repayment' AS table_name, loan_id, customer_id, payment_date_key, payment_amount,
       count(*) AS row_count
FROM ${payments_after_two_snapshots}
GROUP BY ALL
HAVING row_count > 1
