WITH checked AS (
    SELECT 'loan_originations' AS source_table, loan_origination_id AS record_id, loan_id,
           customer_id, coalesce(approval_date, application_date) AS business_date,
           loan_amount AS amount,
           CASE WHEN loan_id IS NULL THEN 'missing_key'
                WHEN business_date IS NULL THEN 'missing_date'
                WHEN year(business_date) NOT BETWEEN 2020 AND 2030 THEN 'outside_calendar'
           END AS reason
    FROM (FROM ${latest_originations}
          UNION ALL BY NAME FROM loan_originations WHERE loan_id IS NULL)
    UNION ALL
    SELECT 'loan_disbursements', disbursement_id, loan_id, customer_id, disbursement_date,
           disbursed_amount,
           CASE WHEN loan_id IS NULL THEN 'missing_key'
                WHEN loan_id NOT IN (SELECT loan_id FROM ${loan_facts}) THEN 'no_loan' END
    FROM (FROM ${latest_disbursements}
          UNION ALL BY NAME FROM loan_disbursements WHERE loan_id IS NULL)
    UNION ALL
    SELECT 'loan_repayments', repayment_id, loan_id, customer_id, payment_date, payment_amount,
           CASE WHEN loan_id IS NULL OR customer_id IS NULL THEN 'missing_key'
                WHEN payment_date IS NULL THEN 'missing_date'
                WHEN year(payment_date) NOT BETWEEN 2020 AND 2030 THEN 'outside_calendar' END
    FROM loan_repayments)
SELECT * FROM checked WHERE reason IS NOT NULL
