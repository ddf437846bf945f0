SELECT loan_id, customer_id, payment_date_key, payment_amount,
       principal_component, interest_component, late_fee, payment_status
FROM ${winning_repayments}
