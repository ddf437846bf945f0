-- The loans of a whole run: validated staging, then facts of known customers only.
WITH known AS (SELECT customer_id FROM ${stage_customers} WHERE reject_reason IS NULL),
loan_originations AS ${valid_originations},
loan_disbursements AS ${valid_disbursements},
loan_repayments AS ${valid_repayments},
stored_loans AS (FROM ${loan_facts} SEMI JOIN known USING (customer_id)),
stored_payments AS (FROM ${payment_facts} SEMI JOIN known USING (customer_id))
SELECT * FROM ${refreshed_loans}
