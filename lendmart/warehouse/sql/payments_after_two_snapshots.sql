SELECT * FROM ${payment_facts}
UNION ALL
SELECT * FROM ${earlier_payments} WHERE payment_amount IS NULL
