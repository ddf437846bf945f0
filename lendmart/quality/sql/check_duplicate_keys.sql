WITH keyed AS (
    SELECT 'customer_records' AS source_table, 'customer_id' AS key_column,
           customer_id::VARCHAR AS key_value, copies
    FROM (SELECT * EXCLUDE (received_on), count(*) AS copies FROM customer_records GROUP BY ALL)
    UNION ALL
    SELECT 'loan_originations', unnest(['loan_origination_id', 'loan_id']),
           unnest([loan_origination_id::VARCHAR, loan_id]), copies
    FROM (SELECT * EXCLUDE (received_on), count(*) AS copies FROM loan_originations GROUP BY ALL)
    UNION ALL
    SELECT 'loan_disbursements', unnest(['disbursement_id', 'loan_id']),
           unnest([disbursement_id::VARCHAR, loan_id]), copies
    FROM (SELECT * EXCLUDE (received_on), count(*) AS copies FROM loan_disbursements GROUP BY ALL)
    UNION ALL
    SELECT 'loan_repayments', 'repayment_id', repayment_id::VARCHAR, copies
    FROM (SELECT * EXCLUDE (received_on), count(*) AS copies FROM loan_repayments GROUP BY ALL))
SELECT source_table, key_column, key_value, sum(copies)::BIGINT AS row_count,
       count(*) AS version_count
FROM keyed
WHERE key_value IS NOT NULL
GROUP BY ALL
HAVING row_count > 1
