-- Every cell of the four feeds, as text, with its row's first column and arrival day.
SELECT 'customer_records' AS source_table, *
FROM (SELECT customer_id AS record_id, received_on AS arrived, COLUMNS(*)::VARCHAR
      FROM customer_records)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (* EXCLUDE (record_id, arrived)))
UNION ALL
SELECT 'loan_originations', *
FROM (SELECT loan_origination_id AS record_id, received_on AS arrived, COLUMNS(*)::VARCHAR
      FROM loan_originations)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (* EXCLUDE (record_id, arrived)))
UNION ALL
SELECT 'loan_disbursements', *
FROM (SELECT disbursement_id AS record_id, received_on AS arrived, COLUMNS(*)::VARCHAR
      FROM loan_disbursements)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (* EXCLUDE (record_id, arrived)))
UNION ALL
SELECT 'loan_repayments', *
FROM (SELECT repayment_id AS record_id, received_on AS arrived, COLUMNS(*)::VARCHAR
      FROM loan_repayments)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (* EXCLUDE (record_id, arrived)))
