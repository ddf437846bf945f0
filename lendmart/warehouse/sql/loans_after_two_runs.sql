-- A whole run on the records received before July 2025, then one on all records.
WITH known AS (SELECT customer_id FROM ${stage_customers} WHERE reject_reason IS NULL),
known_first AS (
    WITH customer_records AS (FROM main.customer_records WHERE received_on < DATE '2025-07-01')
    SELECT customer_id FROM ${stage_customers} WHERE reject_reason IS NULL),
first_loans AS (
    WITH loan_originations AS (FROM ${valid_originations} WHERE received_on < DATE '2025-07-01'),
    loan_disbursements AS (FROM ${valid_disbursements} WHERE received_on < DATE '2025-07-01')
    FROM ${loan_facts} SEMI JOIN known_first USING (customer_id)),
first_payments AS (
    WITH loan_repayments AS (FROM ${valid_repayments} WHERE received_on < DATE '2025-07-01')
    FROM ${payment_facts} SEMI JOIN known_first USING (customer_id)),
stored AS (
    WITH stored_loans AS (FROM first_loans), stored_payments AS (FROM first_payments)
    FROM ${refreshed_loans}),
incoming AS (
    WITH loan_originations AS ${valid_originations}, loan_disbursements AS ${valid_disbursements}
    FROM ${loan_facts} SEMI JOIN known USING (customer_id)),
second_payments AS (
    WITH loan_repayments AS ${valid_repayments}
    FROM ${payment_facts} SEMI JOIN known USING (customer_id)),
stored_loans AS (
    SELECT i.* REPLACE (s.outstanding_principal AS outstanding_principal), 'updated' AS merge_action
    FROM incoming AS i JOIN stored AS s USING (loan_id)
    UNION ALL
    SELECT *, 'inserted' FROM incoming ANTI JOIN stored USING (loan_id)
    UNION ALL
    SELECT *, 'kept' FROM stored ANTI JOIN incoming USING (loan_id)),
stored_payments AS (FROM second_payments UNION ALL FROM first_payments WHERE payment_amount IS NULL)
SELECT r.*, merge_action FROM ${refreshed_loans} AS r JOIN stored_loans USING (loan_id)
