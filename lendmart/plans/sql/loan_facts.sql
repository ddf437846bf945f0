-- One row per loadable loan, before any payment.
SELECT o.loan_id, o.customer_id,
       originated.date_key AS origination_date_key,
       released.date_key AS disbursement_date_key,
       matures.date_key AS maturity_date_key,
       o.loan_amount AS approved_amount, d.disbursed_amount,
       o.interest_rate, o.loan_term_months, o.loan_type, o.channel, o.status,
       0::DECIMAL(18, 2) AS total_paid_amount,
       d.disbursed_amount AS outstanding_principal,
       0 AS default_flag
FROM ${latest_originations} AS o
LEFT JOIN ${latest_disbursements} AS d USING (loan_id)
JOIN ${calendar_days} AS originated
    ON originated.day = coalesce(o.approval_date, o.application_date)
LEFT JOIN ${calendar_days} AS released ON released.day = d.disbursement_date
LEFT JOIN ${calendar_days} AS matures
    ON matures.day = try(originated.day + to_months(o.loan_term_months))
