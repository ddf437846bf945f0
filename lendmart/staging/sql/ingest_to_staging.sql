WITH results AS (
    SELECT 'customer_records' AS source_table, reject_reason IS NULL AS staged
    FROM ${stage_customers}
    UNION ALL
    SELECT 'loan_originations',
           loan_origination_id IS NOT NULL AND loan_id IS NOT NULL AND customer_id IS NOT NULL
           AND greatest(length(loan_id), length(loan_type), length(channel), length(status)) <= 50
    FROM loan_originations
    UNION ALL
    SELECT 'loan_disbursements',
           disbursement_id IS NOT NULL AND loan_id IS NOT NULL AND customer_id IS NOT NULL
           AND greatest(length(loan_id), length(disbursement_method)) <= 50
    FROM loan_disbursements
    UNION ALL
    SELECT 'loan_repayments',
           repayment_id IS NOT NULL AND loan_id IS NOT NULL AND customer_id IS NOT NULL
           AND length(loan_id) <= 50 AND coalesce(length(payment_status), 0) <= 20
    FROM loan_repayments
    UNION ALL
    SELECT source_table, reason IS NULL FROM ${checked_lines})
SELECT source_table, count(staged) AS rows_read, count(*) FILTER (staged) AS rows_staged,
       count(*) FILTER (NOT staged) AS rows_rejected
FROM unnest(['customer_records', 'loan_originations', 'loan_disbursements', 'loan_repayments',
             'disbursement_file_lines', 'repayment_file_lines']) AS sources(source_table)
LEFT JOIN results USING (source_table)
GROUP BY source_table
