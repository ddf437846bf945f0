-- A status refresh of `stored_loans` from `stored_payments`, which the enclosing statement defines.
WITH loan_totals AS (
    SELECT *
    FROM stored_loans
    LEFT JOIN (
        SELECT loan_id, sum(payment_amount) AS paid, sum(principal_component) AS principal,
               count_if(payment_status = 'Late') AS late,
               count_if(payment_status = 'Missed') AS missed
        FROM stored_payments
        GROUP BY loan_id) USING (loan_id))
SELECT loan_id, customer_id, origination_date_key, disbursement_date_key, maturity_date_key,
       approved_amount, disbursed_amount, interest_rate, loan_term_months, loan_type, channel,
       if(disbursed_amount IS NULL, status, ruled_status) AS status,
       ruled_paid AS total_paid_amount,
       if(disbursed_amount IS NULL, outstanding_principal, ruled_balance) AS outstanding_principal,
       ruled_flag AS default_flag
FROM ${status_rule}
