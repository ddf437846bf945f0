WITH stored_loans AS ${loan_facts}, stored_payments AS ${payment_facts}
SELECT * FROM ${refreshed_loans}
