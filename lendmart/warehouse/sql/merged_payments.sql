WITH stored AS ${earlier_payments}, incoming AS ${later_payments}
SELECT *, 'updated' AS merge_action
FROM incoming SEMI JOIN stored USING (loan_id, customer_id, payment_date_key, payment_amount)
UNION ALL
SELECT *, 'inserted'
FROM incoming ANTI JOIN stored USING (loan_id, customer_id, payment_date_key, payment_amount)
UNION ALL
SELECT *, 'kept'
FROM stored ANTI JOIN incoming USING (loan_id, customer_id, payment_date_key, payment_amount)
