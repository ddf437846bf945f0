WITH orphans AS (
    SELECT 'fact_loan' AS child_table, 'customer_id' AS child_column,
           customer_id::VARCHAR AS missing_value
    FROM ${loan_facts} ANTI JOIN customer_records USING (customer_id)
    UNION ALL
    SELECT 'fact_repayment', 'customer_id', customer_id::VARCHAR
    FROM ${payment_facts} ANTI JOIN customer_records USING (customer_id)
    UNION ALL
    SELECT 'fact_repayment', 'loan_id', loan_id
    FROM ${payment_facts} ANTI JOIN ${loan_facts} USING (loan_id))
SELECT *, count(*) AS child_rows, child_column = 'customer_id' AS blocking
FROM orphans
WHERE missing_value IS NOT NULL
GROUP BY ALL
