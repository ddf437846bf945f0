WITH counts AS (
    SELECT 'customer_records' AS source_table, count(*) AS staged_rows,
           count(customer_id) AS keyed_rows, count(DISTINCT customer_id) AS distinct_keys,
           (SELECT count(*) FROM ${newest_customers}) AS loaded_rows
    FROM customer_records
    UNION ALL
    SELECT 'loan_originations', count(*), count(loan_id), count(DISTINCT loan_id),
           (SELECT count(*) FROM ${loan_facts})
    FROM loan_originations
    UNION ALL
    SELECT 'loan_disbursements', count(*), count(loan_id), count(DISTINCT loan_id),
           (SELECT count(*) FROM ${loan_facts} SEMI JOIN loan_disbursements USING (loan_id))
    FROM loan_disbursements
    UNION ALL
    SELECT 'loan_repayments', count(*), count(*) FILTER (is_keyed),
           count(DISTINCT (loan_id, customer_id, payment_date, payment_amount)) FILTER (is_keyed),
           (SELECT count(*) FROM ${payment_facts})
    FROM (SELECT *, loan_id IS NOT NULL AND customer_id IS NOT NULL
                    AND payment_date IS NOT NULL AS is_keyed
          FROM loan_repayments))
SELECT source_table, staged_rows, staged_rows - keyed_rows AS missing_key_rows,
       keyed_rows - distinct_keys AS superseded_rows, distinct_keys - loaded_rows AS skipped_rows,
       loaded_rows
FROM counts
