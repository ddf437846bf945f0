SELECT loan_id, customer_id, last_name, day AS origination_date, status, outstanding_principal,
       coalesce(payments, 0) AS payment_count, coalesce(repaid, 0)::DECIMAL(28, 2) AS repaid_amount
FROM ${refresh_loan_status}
LEFT JOIN ${newest_customers} USING (customer_id)
LEFT JOIN ${calendar_days} ON date_key = origination_date_key
LEFT JOIN (
    SELECT loan_id, count(*) AS payments, sum(payment_amount) AS repaid
    FROM ${payment_facts}
    GROUP BY loan_id) USING (loan_id)
